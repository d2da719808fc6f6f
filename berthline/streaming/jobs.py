"""Streaming jobs over landed files.

* :func:`ledger_revision_merge` keeps the current ledger: the highest
  revision of each declaration, whatever order or batch rows arrive in.
* :func:`lineup_latest_snapshot` keeps each agent's latest snapshot rows,
  including rows that land late.
* :func:`rain_feed_daily` keeps daily station rainfall totals current.
* :func:`nutrient_rollup` keeps imported nutrient mass current, taking back
  what a replaced declaration had added.

Each takes a landing folder of Parquet files (read in arrival order, a few
files per micro-batch), a table folder and a checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthline.functions import month_label, plain_decimal
from berthline.functions.text import strip_spaces
from berthline.operators.composition import NUTRIENTS, drop_zero_groups, nutrient_mass
from berthline.operators.conform import latest_revision, parse_ledger
from berthline.sources.feeds import explode_json_array, RAIN_ELEMENT, usable_json_arrays
from berthline.sources.tables import SCHEMAS
from berthline.streaming.upsert import batch_writer, compact, read_log, read_upserted, run_available

MASSES = [f"mass_{n}" for n in NUTRIENTS]
LEDGER_VALUE_COLUMNS = ["revision", "period", "port", "product", "importer", "volume", "n", "p", "k"]


def landed_stream(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 1,
                  bytes_per_batch: int | None = None) -> DataFrame:
    """Landed Parquet files of ``table`` as a stream, oldest files first. A
    batch takes a number of files or, if given, of bytes."""
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(SCHEMAS[table]).option(*limit).option("latestFirst", False).parquet(landing_dir)


def ledger_revision_merge(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Upsert the current ledger by declaration id as rows stream in.

    The state store keeps, per declaration, the columns of its highest
    revision (``max_by``; a lower revision arriving later cannot win and an
    exact duplicate changes nothing) and the latest ``recorded_at``. Changed
    declarations are upserted each batch. Returns the current table."""
    stream = landed_stream(spark, landing_dir, "ledger_entries", files_per_batch, bytes_per_batch)
    state = stream.groupBy("declaration_id").agg(
        F.max_by(F.struct(*LEDGER_VALUE_COLUMNS), "revision").alias("r"),
        F.max("recorded_at").alias("last_recorded_at"))
    out = state.select("declaration_id", *[F.col(f"r.{c}").alias(c) for c in LEDGER_VALUE_COLUMNS],
                       "last_recorded_at")
    run_available(out.writeStream.outputMode("update").foreachBatch(batch_writer(table_dir)), checkpoint_dir)
    compact(table_dir, read_upserted(spark, table_dir, ["declaration_id"], out.schema))
    return read_upserted(spark, table_dir, ["declaration_id"], out.schema).select(
        "declaration_id", *LEDGER_VALUE_COLUMNS, "last_recorded_at")


LINEUP_RAW = ["source", "snapshot_date", "row_id", "etb", "vessel", "port", "product", "quantity"]


def lineup_latest_snapshot(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                           files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Each source's latest non-null snapshot with its distinct rows.

    A batch writes its rows to a folder of its own, which a replay rewrites.
    After each run the table is compacted to the current rows, so a newer
    snapshot replaces a source's rows and the next run reads only those and
    its own batches. A row arriving late for an older snapshot never shows; a
    late row of the latest snapshot does."""
    stream = landed_stream(spark, landing_dir, "lineup_reports", files_per_batch, bytes_per_batch)
    rows = stream.where(F.col("snapshot_date").isNotNull()).select(*LINEUP_RAW)
    run_available(rows.writeStream.foreachBatch(batch_writer(table_dir)), checkpoint_dir)
    compact(table_dir, current_latest_snapshot(spark, table_dir, rows.schema))
    return current_latest_snapshot(spark, table_dir, rows.schema)


def current_latest_snapshot(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    landed = read_log(spark, table_dir, schema)
    latest = landed.groupBy("source").agg(F.max("snapshot_date").alias("snapshot_date"))
    return (landed.join(latest, ["source", "snapshot_date"]).dropDuplicates(["row_id"])
            .select(*LINEUP_RAW))


def rain_feed_daily(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Daily rainfall per station kept current as responses stream in.

    Usable responses are exploded to hourly readings; the state store keeps
    the running sum and count per (station, day), and changed days are
    upserted each batch. Failed responses add nothing; a later retry adds
    its days."""
    stream = landed_stream(spark, landing_dir, "rain_responses", files_per_batch, bytes_per_batch)
    readings = explode_json_array(usable_json_arrays(stream), RAIN_ELEMENT, keep=["station"]).select(
        "station", F.try_to_date(strip_spaces("DT_MEDICAO"), "yyyy-MM-dd").alias("day"),
        F.coalesce(plain_decimal("CHUVA"), F.lit(0.0)).alias("rain"))
    daily = (readings.where(F.col("day").isNotNull()).groupBy("station", "day")
             .agg(F.sum("rain").alias("rain_mm"), F.count(F.lit(1)).alias("readings")))
    run_available(daily.writeStream.outputMode("update").foreachBatch(batch_writer(table_dir)), checkpoint_dir)
    compact(table_dir, read_upserted(spark, table_dir, ["station", "day"], daily.schema))
    return read_upserted(spark, table_dir, ["station", "day"], daily.schema).select("station", "day", "rain_mm", "readings")


EXACT_SUM = T.DecimalType(38, 10)
ROLLUP_KEYS = ["month", "port", "product"]
ROLLUP_SUMS = ["volume", *MASSES]
_fields = lambda names, kind: [T.StructField(n, kind) for n in names]
SHARE = T.StructType(_fields(ROLLUP_KEYS, T.StringType()) + _fields(ROLLUP_SUMS, EXACT_SUM))
NEWS_SCHEMA = T.StructType([T.StructField("declaration_id", T.LongType()), T.StructField("revision", T.IntegerType()), *_fields(["now", "was"], SHARE)])
ROLLUP_SCHEMA = T.StructType(_fields(ROLLUP_KEYS, T.StringType()) + _fields(["declarations"], T.LongType()) + _fields(ROLLUP_SUMS, EXACT_SUM))


def declared_share(rows: DataFrame) -> DataFrame:
    """Each declaration's highest revision among ``rows`` and what it adds to
    its group (``now``), null if it has no date, port or product."""
    ledger = nutrient_mass(parse_ledger(latest_revision(rows, LEDGER_VALUE_COLUMNS)))
    usable = F.col("period_date").isNotNull() & F.col("port").isNotNull() & F.col("product").isNotNull()
    share = F.struct(month_label("period_date").alias("month"), "port", "product", F.col("volume_dec").cast(EXACT_SUM).alias("volume"),
                     *[F.col(m).cast(EXACT_SUM).alias(m) for m in MASSES])
    return ledger.select("declaration_id", "revision", F.when(usable, share).alias("now"))


def nutrient_rollup(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Imported tonnage and nutrient mass per month, port and product, kept
    current as declarations and their revisions stream in.

    A batch first notes, in a table of its own, the declarations whose highest
    revision rose: what they add now and what they had added before. The sums
    of these changes per group are then added to the rollup. A batch that is
    repeated after a stop compares with earlier batches only and rewrites its
    own folders. Amounts are exact decimals, so what is taken back leaves no
    residue."""
    news_dir, rollup_dir = f"{table_dir}/declarations", f"{table_dir}/rollup"

    def known(before: int | None = None) -> DataFrame:
        news = read_log(spark, news_dir, NEWS_SCHEMA)
        news = news if before is None else news.where(F.col("batch_id") < before)
        return news.groupBy("declaration_id").agg(F.max("revision").alias("revision"), F.max_by("now", "revision").alias("now"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = known(batch_id).select("declaration_id", F.col("revision").alias("old_revision"), F.col("now").alias("was"))
        risen = declared_share(batch).join(before, "declaration_id", "left").where("old_revision IS NULL OR revision > old_revision")
        batch_writer(news_dir)(risen.select(*NEWS_SCHEMA.names), batch_id)
        news = spark.read.schema(NEWS_SCHEMA).parquet(f"{news_dir}/batch_id={batch_id}")
        change = lambda share, sign: F.struct(F.col(share).alias("share"), F.lit(sign).alias("sign"))
        signed = lambda c: F.when(F.col("c.sign") > 0, F.col(f"c.share.{c}")).otherwise(-F.col(f"c.share.{c}"))
        changes = news.select(F.explode(F.array(change("now", 1), change("was", -1))).alias("c")).where("c.share IS NOT NULL")
        sums = changes.groupBy(*[F.col(f"c.share.{k}").alias(k) for k in ROLLUP_KEYS]).agg(
            F.sum("c.sign").alias("declarations"), *[F.sum(signed(c)).cast(EXACT_SUM).alias(c) for c in ROLLUP_SUMS])
        batch_writer(rollup_dir)(sums, batch_id)

    stream = landed_stream(spark, landing_dir, "ledger_entries", files_per_batch, bytes_per_batch)
    run_available(stream.writeStream.foreachBatch(apply), checkpoint_dir)
    compact(news_dir, known().withColumn("was", F.lit(None).cast(SHARE)).select(*NEWS_SCHEMA.names))
    compact(rollup_dir, current_rollup(spark, rollup_dir))
    current = drop_zero_groups(current_rollup(spark, rollup_dir).where("declarations > 0"), ROLLUP_SUMS)
    return current.select(*ROLLUP_KEYS, "declarations", *[F.col(c).cast("double").alias(c) for c in ROLLUP_SUMS])


def current_rollup(spark: SparkSession, rollup_dir: str) -> DataFrame:
    return read_log(spark, rollup_dir, ROLLUP_SCHEMA).groupBy(*ROLLUP_KEYS).agg(
        F.sum("declarations").alias("declarations"), *[F.sum(c).cast(EXACT_SUM).alias(c) for c in ROLLUP_SUMS])
