"""From raw documents to a training mixture, stage by stage.

Each stage takes what the one before kept, is written as Parquet to the shared
work folder and read from there, so a lost executor or a stop costs at most
the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from berthline.llm.decontamination import drop_contaminated
from berthline.llm.exact_dedup import drop_exact_copies
from berthline.llm.language_id import drop_unidentified
from berthline.llm.mixing import balanced_targets, mix_documents
from berthline.llm.near_dedup import drop_near_copies
from berthline.llm.storage import stored
from berthline.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents in no recognisable language."""
    return drop_unidentified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Choose the documents of a mixture with even languages and how often each is read."""
    return mix_documents(docs, targets=balanced_targets(docs))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", remove_exact_copies),
    ("near deduplication", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result has the documents'
    columns and ``copies``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
