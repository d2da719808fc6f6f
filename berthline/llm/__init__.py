"""Preparation of language-model training text: deduplication, filtering,
scoring, mixing, chat formatting and web archives, each as a Spark job."""
