"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of fixed size. A block's name is an integer: the
upper 48 bits choose a bucket by hash, the lower 16 bits are the block's place
among the sorted distinct blocks of that bucket, so two blocks share a name
exactly when their bytes are equal. Adjacent names are then paired and the
pairs named in the same way, until one name is left per document. Documents
are equal exactly when they have as many blocks and the same last name.

Only buckets that hold more than one distinct value need a look-up table.
Such buckets are rare, so naming costs one shuffle of the blocks, combined in
each task first: a text with very many copies is sent once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.decisions import keep_decided
from berthline.llm.storage import stored
from berthline.sources.tables import read_table

BLOCK_BYTES = 8192
RANK_BITS = 16
SPACES = r"[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """Runs of ASCII white space become one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def named(values: DataFrame, value: str, hash_bits: int = 64 - RANK_BITS) -> DataFrame:
    """Replace column ``value`` by ``name``, a BIGINT that is equal exactly
    for equal values. Fewer ``hash_bits`` only make the look-up table larger."""
    hashed = F.shiftleft(F.shiftrightunsigned(F.xxhash64(value), 64 - hash_bits), RANK_BITS)
    values = values.withColumn("bucket", hashed)
    shared = (values.groupBy("bucket").agg(F.collect_set(value).alias("found"))
              .where(F.size("found") > 1)
              .select("bucket", F.posexplode(F.array_sort("found")).alias("place", value)))
    shared = stored(shared, "shared-buckets")
    place = F.coalesce("place", F.lit(0))
    fits = F.when(place < 1 << RANK_BITS, place).otherwise(F.raise_error(F.lit("too many values in one bucket")))
    return (values.join(shared, ["bucket", value], "left")
            .withColumn("name", F.col("bucket") + fits).drop("bucket", "place", value))


def block_identities(documents: DataFrame, block_bytes: int = BLOCK_BYTES,
                     hash_bits: int = 64 - RANK_BITS) -> DataFrame:
    """One row per distinct (``doc_id``, normalised text) with ``text_sha256``,
    ``repeats`` (rows that repeat both) and the text's collision-free identity
    (``n_blocks``, ``name``)."""
    text = documents.select("doc_id", F.encode(normalised_text(F.col("text")), "UTF-8").alias("bytes"))
    blocks = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1),
                      lambda i: F.substring("bytes", i * block_bytes + 1, F.lit(block_bytes)))
    pieces = (text.select("doc_id", "bytes", F.sha2("bytes", 256).alias("text_sha256"), blocks.alias("n_blocks"))
              .select("doc_id", "text_sha256", "n_blocks", F.posexplode(cut).alias("pos", "block")))
    keys = ["doc_id", "text_sha256", "n_blocks"]
    names = stored(named(pieces, "block", hash_bits).groupBy(*keys, "pos")
                   .agg(F.first("name").alias("name"), F.count("*").alias("repeats")), "block-names")
    longest = names.agg(F.max("n_blocks")).first()[0] or 1
    identities, width = names.where("n_blocks = 1"), 1
    names = names.where("n_blocks > 1")
    while width < longest:
        width *= 2
        side = lambda odd: F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        pairs = (names.groupBy(*keys, F.expr("pos div 2").cast("int").alias("pair_pos"))
                 .agg(F.struct(side(0).alias("left"), side(1).alias("right")).alias("pair"),
                      F.max("repeats").alias("repeats"))
                 .withColumnRenamed("pair_pos", "pos"))
        names = stored(named(pairs, "pair", hash_bits), "pair-names")
        identities = identities.unionByName(names.where(F.col("n_blocks") <= width))
        names = names.where(F.col("n_blocks") > width)
    return identities.drop("pos")


def exact_copies(documents: DataFrame, block_bytes: int = BLOCK_BYTES,
                 hash_bits: int = 64 - RANK_BITS) -> DataFrame:
    """For every document, which document of equal text stays.

    Texts are equal when they are identical after each run of ASCII white
    space becomes one space. Of equal texts the smallest ``doc_id`` stays
    (``keep_id``); ``group_size`` counts the rows of that text.

    A null text counts as empty. Rows that repeat both id and text come back
    as one row whose ``repeats`` says how many there were. A null id stays
    only if no row of that text has an id. Columns other than ``doc_id`` and
    ``text`` are ignored. An empty table gives an empty result.
    """
    identities = block_identities(documents, block_bytes, hash_bits)
    groups = (identities.groupBy("n_blocks", "name")
              .agg(F.min("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")))
    return identities.join(groups, ["n_blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "repeats")


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, without exact copies: one row
    of each text stays, chosen as in :func:`exact_copies`."""
    digest = F.sha2(F.encode(normalised_text(F.col("text")), "UTF-8"), 256)
    return keep_decided(documents, exact_copies(documents).withColumnRenamed("text_sha256", "digest"), digest)


def exact_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and digest."""
    return exact_copies(read_table(spark, base_dir, "documents"))
