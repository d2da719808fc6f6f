"""Preference pairs as one prompt and two masked completions.

The turns that the chosen and the rejected conversation share from the start
are the prompt, rendered once. What follows is rendered for each of the two,
with the spans a model should learn: the assistant's own words and the mark
that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How a turn is rendered: before the role, before the text, after the text.
OPEN, BODY, CLOSE = "<|im_start|>", "\n", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Longer conversations go on in further rows, so that a row stays bounded.
TURNS_PER_ROW = 1000


def _completion(turns: Column) -> Column:
    """Text and learned spans (code points, end excluded) of ``turns``, an
    array of (role, text)."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("size"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("learned"))

    def add(done: Column, turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), turn["role"], F.lit(BODY))
        begin = done["size"] + F.length(head)
        end = begin + F.length(turn["text"]) + len(CLOSE)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(F.concat(done["text"], head, turn["text"], F.lit(CLOSE + "\n")).alias("text"),
                        (end + 1).alias("size"),
                        F.when(turn["role"] == LEARNED_ROLE, F.concat(done["learned"], span))
                        .otherwise(done["learned"]).alias("learned"))
    return F.aggregate(turns, start, add)


def format_preferences(turns: DataFrame, turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
    """One row per pair with ``prompt``, ``chosen`` and ``rejected`` text and
    the learned spans of both completions.

    ``turns`` has one row per turn: ``pair_id``, ``side`` (``chosen`` or
    ``rejected``), ``turn``, ``role`` and ``text``. The prompt ends before the
    first turn that differs in role or text or that only one side has. Two
    equal conversations give a prompt and empty completions.

    A pair of more turns than ``turns_per_row`` goes on in rows with a higher
    ``part``; their texts follow one another, and spans count from the start of
    the row. Null roles and texts count as empty. A side's turns follow their
    number, null first, then role and text, so different turns of one number
    follow one another; a row that repeats another counts once. Rows of another
    side and other columns are ignored. An empty table gives an empty
    result.
    """
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.max(F.when(F.col("side") == name, F.col("said"))).alias(name)
    in_order = Window.partitionBy("pair_id", "side").orderBy("turn", "said.role", "said.text")
    paired = (turns.where(F.col("side").isin("chosen", "rejected")).select("pair_id", "side", "turn", said.alias("said"))
              .withColumn("turn", (F.dense_rank().over(in_order) - 1).cast("long"))
              .groupBy("pair_id", "turn").agg(side("chosen"), side("rejected")))
    parting = paired.groupBy(F.col("pair_id").alias("parted")).agg(
        F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("parting"))
    ordered = (paired.join(parting, F.col("pair_id").eqNullSafe(F.col("parted")))
               .groupBy("pair_id", "parting", F.floor(F.col("turn") / turns_per_row).alias("part"))
               .agg(F.array_sort(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns")))
    shared = F.filter("turns", lambda t: F.col("parting").isNull() | (t["turn"] < F.col("parting")))
    after = lambda name: F.transform(
        F.filter("turns", lambda t: (t["turn"] >= F.col("parting")) & t[name].isNotNull()), lambda t: t[name])
    made = ordered.select("pair_id", "part", _completion(F.transform(shared, lambda t: t["chosen"]))["text"].alias("prompt"),
                          _completion(after("chosen")).alias("c"), _completion(after("rejected")).alias("r"))
    return made.select("pair_id", "part", "prompt", F.col("c.text").alias("chosen"), F.col("c.learned").alias("chosen_learned"),
                       F.col("r.text").alias("rejected"), F.col("r.learned").alias("rejected_learned"))
