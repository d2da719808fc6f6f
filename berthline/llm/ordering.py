"""Order the rows of groups of any size.

Rows are dealt to tasks by ranges of (group, order), so a very large group
spreads over many tasks. What crosses from task to task is one row for each
group in each range: counts and sums, which add up to places and running sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from berthline.llm.storage import stored


def placed(rows: DataFrame, group: str, order: list[str], keep: list[str]) -> DataFrame:
    """The columns ``group`` and ``keep`` with ``place``, counted from 1 in
    ``order`` within each group, and ``range``, the range that held the row.
    Rows that agree in all of ``order`` get places next to each other; rows
    without a group are left out. The result is stored."""
    ranged = stored(rows.where(F.col(group).isNotNull()).repartitionByRange(group, *order)
                    .sortWithinPartitions(group, *order)
                    .select(group, *keep, F.monotonically_increasing_id().alias("row_no")), "ranges")
    ranged = ranged.withColumn("range", F.shiftright("row_no", 33))  # the partition's number is in the upper bits
    pieces = ranged.groupBy(group, "range").agg(F.min("row_no").alias("first_row"), F.count("*").alias("n_rows"))
    earlier = W.partitionBy(group).orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)))
    return stored(ranged.join(pieces, [group, "range"]).select(
        group, *keep, "range", (F.col("row_no") - F.col("first_row") + F.col("before") + 1).alias("place")), "places")


def accumulated(rows: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """``rows``, as :func:`placed` returns them, with each of ``columns``
    replaced by its sum over all rows of the group up to this one."""
    here = W.partitionBy(group, "range").orderBy("place").rowsBetween(W.unboundedPreceding, W.currentRow)
    earlier = W.partitionBy(group).orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    totals = rows.groupBy(group, "range").agg(*[F.sum(c).alias(c) for c in columns])
    before = totals.select(group, "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])
    return (rows.withColumns({c: F.sum(c).over(here) for c in columns}).join(before, [group, "range"])
            .withColumns({c: F.col(c) + F.col(f"{c}_before") for c in columns})
            .drop(*[f"{c}_before" for c in columns]))


def joined_digests(pieces: DataFrame, group: list[str], order: str, separator: str) -> DataFrame:
    """The SHA-256 (``sha256``, lower-case hex) of each group's ``piece``
    texts in UTF-8, joined in ``order``. Such a digest is taken in sequence, so
    a group is read by one task, but as a stream of sorted rows that is never
    held as a whole."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for k, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist()):
                if state is None or k != key:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = k, hashlib.sha256(piece.encode())
                else:
                    state.update((separator + piece).encode())
            yield made(done)
        if state is not None:
            yield made([(key, state.hexdigest())])

    rows = pieces.select(F.struct(*group).alias("key"), order, "piece")
    schema = f"key {rows.schema['key'].dataType.simpleString()}, sha256 string"
    key_type = pa.struct([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[f.dataType.simpleString()])
                          for f in rows.schema["key"].dataType])

    def made(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], key_type), pa.array([d for _, d in done], pa.string())],
                                          names=["key", "sha256"])
    return rows.repartition("key").sortWithinPartitions("key", order).mapInArrow(digest, schema).select("key.*", "sha256")
