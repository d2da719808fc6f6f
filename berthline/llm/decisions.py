"""Apply what a deduplication step decided to the documents themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from berthline.llm.storage import stored


def keep_decided(documents: DataFrame, decisions: DataFrame, digest: Column) -> DataFrame:
    """The rows of ``documents`` that ``decisions`` keeps, all columns.

    ``decisions`` has one row per ``doc_id`` and ``digest`` with ``kept`` and
    ``repeats``, the number of rows that share both; of those, one stays.
    ``digest`` computes the same value from the documents' ``text``. The texts
    are shuffled once, by that key: the rows to drop grow with the documents,
    so they are never broadcast.
    """
    key = lambda value: F.concat_ws("=", value.cast("string"), F.col("doc_id").cast("string")).alias("row_key_")
    marked = stored(decisions.where("NOT kept OR repeats > 1").select(key(F.col("digest")), F.col("kept").alias("row_kept_")),
                    "rows-to-drop")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")  # apart from the columns needed here
    judged = documents.select(row, key(digest)).join(marked.hint("merge"), "row_key_", "left")
    place = F.row_number().over(W.partitionBy("row_key_").orderBy("row_key_"))
    return (judged.where("row_kept_ IS NULL OR row_kept_").withColumn("row_place_", place).where("row_place_ = 1")
            .select("row.*"))
