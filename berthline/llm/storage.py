"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from berthline.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared work folder and read
    it back. Later steps neither recompute it nor depend on the executors that
    made it, and the planner knows its size, so it is broadcast only when it
    is small enough."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
