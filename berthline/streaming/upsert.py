"""A keyed upsert table written by micro-batches.

Each micro-batch writes the rows it changed into its own ``batch_id=<n>``
folder with ``overwrite``; a batch replayed after a restart rewrites the same
folder, so nothing is counted twice. Reading takes, per key, the row of the
latest batch.

Compaction writes the current rows to ``<table>-base/upto=<n>``. Readers then
take that base and only the batches after it, so older batch folders are no
longer read and can be removed whenever retention allows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def batch_writer(table_dir: str):
    """A ``foreachBatch`` function writing each batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def _read_parts(spark: SparkSession, path: str, schema: StructType, part: str) -> DataFrame:
    full = StructType([*schema.fields, StructField(part, IntegerType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def read_log(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Rows of the newest base and of every batch after it, with ``batch_id``.
    ``schema`` is the batch schema, so a table with no batch reads as empty."""
    table_dir = table_dir.rstrip("/")
    base = _read_parts(spark, f"{table_dir}-base", schema, "upto")
    upto = base.agg(F.max("upto")).first()[0]
    log = _read_parts(spark, table_dir, schema, "batch_id")
    if upto is None:
        return log
    return (base.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
            .unionByName(log.where(F.col("batch_id") > upto)))


def read_upserted(spark: SparkSession, table_dir: str, keys, schema: StructType) -> DataFrame:
    """Current rows of an upsert table: per key, the latest batch's row."""
    log = read_log(spark, table_dir, schema)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
            .select(*keys, "_r.*"))


def compact(table_dir: str, current: DataFrame) -> None:
    """Make ``current``, the rows that the table's readers see now, its new
    base. Without a batch since the last base there is nothing to do."""
    newest = read_log(current.sparkSession, table_dir, current.schema).agg(F.max("batch_id")).first()[0]
    path = f"{table_dir.rstrip('/')}-base"
    made = _read_parts(current.sparkSession, path, current.schema, "upto").agg(F.max("upto")).first()[0]
    if newest is not None and (made is None or newest > made):
        current.write.mode("overwrite").parquet(f"{path}/upto={newest}")


def run_available(query_builder, checkpoint_dir: str, timeout_s: float | None = None):
    """Start a query with ``trigger(availableNow=True)``: process everything
    landed so far in bounded micro-batches, then stop. Restarting with the
    same checkpoint resumes after the last committed batch."""
    q = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q
