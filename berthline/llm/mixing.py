"""Mixing sources to target weights by hierarchical budgeting.

Documents form a tree: domain, then language, then source. A token budget
flows from the root down. Each node shares its budget among its children by
weight, but no child gets more than its documents can give within
``max_epochs`` passes. What one child cannot use goes to its siblings first;
only when a whole subtree runs short does the rest pass to the siblings of
its parent. Every leaf then takes whole passes over its documents, and the
rest of its budget as a prefix of one more pass in seeded random order.

The prefix of a large source is found without sorting the source: the order
is cut into 4096 slices by hash, slice totals find the one slice in which the
budget ends, and only that slice is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from berthline.llm.storage import stored
from berthline.sources.tables import read_table

TREE = ("domain", "lang", "source")
SLICE_BITS = 12
#: Target shares of the domains in a training mixture.
DOMAIN_WEIGHTS = {"prose": 0.9, "table": 0.1}


def text_domain(text: Column) -> Column:
    """``table`` for text with cells set apart by bars, else ``prose``."""
    return F.when(text.contains(" | "), "table").otherwise("prose")


def count_tokens(text: Column) -> Column:
    """Tokens between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def balanced_targets(documents: DataFrame, domains: dict[str, float] = DOMAIN_WEIGHTS) -> DataFrame:
    """Targets that give each domain its weight and, within a domain, every
    language of ``documents`` the same share. Rows without a language count as
    one more language."""
    named = F.explode(F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*map(F.lit, domains.values()))))
    languages = documents.select(F.col("lang").cast("string").alias("lang")).distinct()
    return (documents.sparkSession.range(1).select(named.alias("domain", "weight"))
            .select(F.array("domain").alias("node"), "weight")
            .unionByName(languages.select("lang", named.alias("domain", "weight"))
                         .select(F.array("domain", "lang").alias("node"), F.lit(1.0).alias("weight"))))


def share_budget(nodes: DataFrame) -> DataFrame:
    """Share ``parent_budget`` among the nodes of each ``parent`` in proportion
    to ``weight``, none above its ``capacity``; adds ``budget``.

    Nodes are visited from the one that fills first. A node is full when its
    capacity is within its share of what the fuller ones leave.
    """
    order = W.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "node")
    before, onward = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    whole = W.partitionBy("parent")
    level = (F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
             + F.col("capacity") / F.col("weight") * F.sum("weight").over(onward))
    full = F.col("full")
    left = F.col("parent_budget") - F.coalesce(F.sum(F.when(full, F.col("capacity"))).over(whole), F.lit(0.0))
    open_weight = F.sum(F.when(~full, F.col("weight"))).over(whole)
    return (nodes.where("weight > 0").withColumn("full", level <= F.col("parent_budget"))
            .withColumn("budget", F.when(full, F.col("capacity")).otherwise(left * F.col("weight") / open_weight))
            .drop("full"))


def leaf_budgets(leaves: DataFrame, depth: int, budget: float, max_epochs: int, tempering: float,
                 targets: DataFrame | None = None) -> DataFrame:
    """Budget of every leaf. ``leaves`` holds ``node`` (its path as an array)
    and ``tokens``; ``targets`` holds ``node`` (any path) and ``weight``."""
    parents = None
    for level in range(1, depth + 1):
        nodes = (leaves.groupBy(F.slice("node", 1, level).alias("node"))
                 .agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0")
                 .select("node", "tokens", F.slice("node", 1, level - 1).alias("parent") if level > 1
                         else F.array().cast("array<string>").alias("parent")))
        own = F.pow(F.col("tokens") / F.sum("tokens").over(W.partitionBy("parent")), F.lit(tempering))
        nodes = nodes.withColumn("weight", own).withColumn("capacity", F.col("tokens") * max_epochs)
        if targets is not None:
            wanted = targets.select("node", F.col("weight").cast("double").alias("target"))
            nodes = (nodes.join(wanted, "node", "left")
                     .withColumn("weight", F.coalesce("target", "weight")).drop("target"))
        nodes = (nodes.withColumn("parent_budget", F.lit(float(budget))) if parents is None
                 else nodes.join(parents, "parent"))
        shared = share_budget(nodes)
        parents = shared.select(F.col("node").alias("parent"), F.col("budget").alias("parent_budget"))
    return shared.select("node", F.col("tokens").cast("long").alias("tokens"),
                         F.floor(F.col("budget") + 1e-6).alias("budget"))


def _order(seed: int) -> Column:
    """Place of a document in the pass after its leaf's whole passes."""
    return F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc_id"))


def selection_plan(sized: DataFrame, depth: int, budget_ratio: float, max_epochs: int, tempering: float,
                   seed: int, targets: DataFrame | None = None) -> DataFrame:
    """One row per leaf: how many ``whole`` passes it gives, and up to which
    document (``last``) of the next pass. ``sized``: doc_id, node, tokens."""
    leaves = stored(sized.groupBy("node").agg(F.sum("tokens").alias("tokens")), "leaf-tokens")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, depth, total * budget_ratio, max_epochs, tempering, targets)
    passes = stored(budgets.select("node", F.expr("budget div tokens").alias("whole"),
                                   F.expr("budget % tokens").alias("rest")), "leaf-passes")
    placed = (sized.join(passes, "node").withColumn("place", _order(seed))
              .withColumn("slice", F.shiftrightunsigned("place", 64 - SLICE_BITS)))
    upto = F.sum("slice_tokens").over(W.partitionBy("node").orderBy("slice"))
    last_slice = stored(placed.groupBy("node", "rest", "slice").agg(F.sum("tokens").alias("slice_tokens"))
                        .withColumn("before", upto - F.col("slice_tokens"))
                        .where("before <= rest AND rest < before + slice_tokens")
                        .select("node", "slice", "before"), "last-slices")
    reached = F.col("before") + F.sum("tokens").over(W.partitionBy("node").orderBy("place", "doc_id"))
    last = (placed.join(last_slice, ["node", "slice"]).withColumn("reached", reached).where("reached <= rest")
            .groupBy("node").agg(F.max(F.struct("place", "doc_id")).alias("last")))
    return stored(passes.join(last_slice, "node", "left").join(last, "node", "left")
                  .select("node", "whole", "slice", "last"), "mixing-plan")


def mix_documents(documents: DataFrame, budget_ratio: float = 1.0, max_epochs: int = 4, tempering: float = 0.7,
                  seed: int = 17, targets: DataFrame | None = None) -> DataFrame:
    """The documents of the mixture, all columns, with ``copies``: how many
    times each is to be read.

    The budget is ``budget_ratio`` times the tokens at hand. ``targets`` gives
    weights for paths of the tree, for example ``["prose", "en"]``; a node
    without one weighs its share of its parent's tokens to the power
    ``tempering``, which lifts small sources. Weight 0 leaves a node out.

    Null languages and sources are nodes of their own. Documents without
    tokens are taken with the documents around them, and left out where a
    leaf has no tokens at all. Rows that repeat an id are taken or left
    together. A column named ``copies`` is replaced; other extra columns pass
    through. An empty table gives an empty result.
    """
    node = F.array(text_domain(F.coalesce("text", F.lit(""))), F.col("lang").cast("string"),
                   F.col("source").cast("string"))
    sized = stored(documents.select("doc_id", node.alias("node"), count_tokens(F.col("text")).alias("tokens")),
                   "document-tokens")
    plan = selection_plan(sized, len(TREE), budget_ratio, max_epochs, tempering, seed, targets)
    place = _order(seed)
    slice_no = F.shiftrightunsigned(place, 64 - SLICE_BITS)
    more = F.coalesce((slice_no < F.col("slice"))
                      | ((slice_no == F.col("slice")) & (F.struct(place, F.col("doc_id")) <= F.col("last"))), F.lit(False))
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c != "copies"]
    return (documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "doc_id",
                             node.alias("node"))
            .join(plan, "node").withColumn("copies", (F.col("whole") + more.cast("int")).cast("int"))
            .where("copies > 0").select(*kept, "copies"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents in a mixture that meets :func:`balanced_targets`,
    with leaf, tokens and copies."""
    documents = read_table(spark, base_dir, "documents")
    mixed = mix_documents(documents, targets=balanced_targets(documents))
    return mixed.select("doc_id", text_domain(F.col("text")).alias("domain"), "lang", "source",
                        count_tokens(F.col("text")).alias("tokens"), "copies")
