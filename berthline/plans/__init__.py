"""End-to-end jobs. Each public job takes ``(spark, base_dir)``, reads the
landed tables under ``base_dir`` and returns a DataFrame; parameters such as
the snapshot or month have keyword defaults."""
