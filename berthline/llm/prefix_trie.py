"""The prefix tree of conversations that share turns.

Conversations that branch from one another repeat their first turns. Each turn
text is named once by an integer, and a conversation's first d turns have the
fingerprint ``sum(code(turn i) * base^(i-1))`` modulo a prime, in several lanes.
Fingerprints form a monoid: a sequence of n turns with fingerprint f, followed
by one with g, has ``f + base^n * g``. So the fingerprints of a branch follow
from those of the conversation it branched from and its own, without putting
its text together.

Equal fingerprints are then verified. All members of a node must end in the
same named turn. That suffices: taking the same last turn from equal
fingerprints leaves equal ones, so the turns before agree as well if the node
above is verified. Should two different sequences ever meet in a fingerprint,
everything is done again with other codes.

Sums over subtrees need no walk through the tree. Every node belongs to its
smallest member, and a conversation owns its path from some depth on, so each
conversation adds its share to all nodes on its path in one aggregate.
"""

from __future__ import annotations

import random
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthline.llm.exact_dedup import named
from berthline.llm.ordering import accumulated, joined_digests, placed
from berthline.llm.storage import stored

PRIME = (1 << 31) - 1
LANES = [f"f{i}" for i in range(3)]
NODE = ["depth", *LANES]


def lane_bases(attempt: int) -> dict[str, int]:
    draw = random.Random(attempt)
    return {lane: draw.randrange(1 << 16, PRIME) for lane in LANES}


def turn_code(lane: str, attempt: int) -> Column:
    """What a named turn counts for in one lane."""
    return F.pmod(F.xxhash64(F.lit(f"{attempt}{lane}"), "name"), F.lit(PRIME))


def power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, for exponents below 2**32."""
    result = F.lit(1).cast("long")
    for bit in range(32):
        factor = F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, F.lit(pow(base, 1 << bit, PRIME))).otherwise(F.lit(1))
        result = result * factor % PRIME
    return result


def prefix_states(turns: DataFrame, attempt: int) -> DataFrame:
    """Per conversation and ``place``: the fingerprint and the bytes of all
    turns up to there, and the turn's own ``name`` and ``n_bytes``."""
    bases = lane_bases(attempt)
    terms = {lane: turn_code(lane, attempt) * power(bases[lane], F.col("place") - 1) % PRIME for lane in LANES}
    sums = accumulated(turns.withColumns({**terms, "bytes": F.col("n_bytes")}), "conv_id", [*LANES, "bytes"])
    return stored(sums.withColumns({lane: F.col(lane) % PRIME for lane in LANES}).drop("range"), "prefixes")


def rebuilt_prefixes(states: DataFrame, branches: DataFrame, attempt: int) -> DataFrame:
    """All prefixes of every conversation as it reads after branching, with the
    ``length`` and ``total`` bytes of the whole."""
    renamed = lambda df, prefix: df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in df.columns])
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    points = states.select("conv_id", "place", *LANES, "bytes")
    sizes = states.groupBy("conv_id").agg(F.max("place").alias("n"), F.max("bytes").alias("bytes"))
    cuts = (sizes.join(branches, "conv_id", "left").withColumn("head", zero("head"))
            .join(renamed(sizes.select("conv_id", "n"), "base"), F.col("base_id") == F.col("base_conv_id"), "left")
            .withColumn("joint", F.least("head", zero("base_n"))).drop("base_conv_id"))
    cuts = cuts.join(renamed(points, "head"), (F.col("base_id") == F.col("head_conv_id")) & (F.col("joint") == F.col("head_place")), "left")
    cuts = cuts.join(renamed(points, "own"), (F.col("conv_id") == F.col("own_conv_id")) & (F.col("head") == F.col("own_place")), "left")
    goes_on = F.col("n") > F.col("head")
    cuts = stored(cuts.select(
        "conv_id", "base_id", "head", "joint", *[zero(f"{side}_{c}").alias(f"{side}_{c}") for side in ("head", "own") for c in (*LANES, "bytes")],
        (F.col("joint") + F.when(goes_on, F.col("n") - F.col("head")).otherwise(0)).alias("length"),
        (zero("head_bytes") + F.when(goes_on, F.col("bytes") - zero("own_bytes")).otherwise(0)).alias("total")), "cuts")

    whole = ["length", "total"]
    root = cuts.select("conv_id", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("name", *LANES, "bytes", "n_bytes")], *whole)
    heads = (states.withColumnRenamed("conv_id", "base_id").join(cuts.select("conv_id", "base_id", "joint", *whole), "base_id")
             .where("place <= joint").select("conv_id", F.col("place").alias("depth"), "name", *LANES, "bytes", "n_bytes", *whole))
    # a branch point beyond the end of the other conversation moves the own turns forward
    shift = {lane: power(pow(base, -1, PRIME), F.col("head") - F.col("joint")) for lane, base in lane_bases(attempt).items()}
    tails = states.join(cuts, "conv_id").where("place > head").select(
        "conv_id", (F.col("place") - F.col("head") + F.col("joint")).alias("depth"), "name",
        *[((F.col(f"head_{lane}") + F.pmod(F.col(lane) - F.col(f"own_{lane}"), F.lit(PRIME)) * shift[lane]) % PRIME).alias(lane) for lane in LANES],
        (F.col("head_bytes") + F.col("bytes") - F.col("own_bytes")).alias("bytes"), "n_bytes", *whole)
    return stored(root.unionByName(heads).unionByName(tails), "rebuilt-prefixes")


def grouped_prefixes(prefixes: DataFrame) -> DataFrame:
    """One row per node; ``name`` and ``other_name`` differ if the fingerprints
    of different sequences met."""
    return stored(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum((F.col("depth") == F.col("length")).cast("long")).alias("n_ends"),
        F.min("name").alias("name"), F.max("name").alias("other_name"), F.min("bytes").alias("bytes"), F.min("n_bytes").alias("n_bytes")), "nodes")


def prefix_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``branches`` has
    at most one row per ``conv_id``: the conversation begins with the first
    ``head`` turns of conversation ``base_id`` (all if it has fewer, none if it
    is absent) in place of its own first ``head``. Others stand as they are.

    A node has its ``depth`` in turns, the smallest ``conv_id`` among its
    members and that of the node above (``parent_conv_id``), ``n_convs``
    members, ``n_children``, ``n_leaves`` in its subtree, ``saved_tokens`` (the
    bytes of its subtree's turns that need not be stored again, since members
    share them) and ``ends_sha256`` over the ids of members that end there, in
    ascending order and joined by commas. The root has depth 0 and no parent.

    Turns follow their number, null first, then role and text, so repeated rows
    and numbers stay. Null roles and texts count as empty. Rows without a
    ``conv_id`` and other columns are ignored. An empty table has no nodes.
    """
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("said", F.struct("role", "text"))
    said = placed(named(said, "said").withColumn("n_bytes", F.octet_length("text").cast("long")), "conv_id", ["turn", "role", "text"],
                  ["name", "n_bytes"])
    branches = branches.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("base_id").cast("long").alias("base_id"),
                               F.greatest(F.col("head").cast("long"), F.lit(0)).alias("head"))
    for attempt in count():
        prefixes = rebuilt_prefixes(prefix_states(said, attempt), branches, attempt)
        nodes = grouped_prefixes(prefixes)
        if nodes.where("name != other_name").isEmpty():
            break

    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.min(F.col("bytes") - F.col("n_bytes")).alias("shared"),
                                         F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaf"))
    own_from = F.coalesce("own_from", F.col("length") + 1)
    below = F.col("depth") + 1
    sums = (prefixes.join(owned, "conv_id", "left").groupBy(*NODE).agg(
        F.sum(((own_from <= below) & (below <= F.col("length"))).cast("long")).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.when(F.col("depth") < own_from, F.coalesce("shared", "total") - F.col("bytes") + F.col("n_bytes")).otherwise(0)).alias("saved_tokens")))

    ends = prefixes.where("depth = length").groupBy(*NODE, F.shiftright("conv_id", 16).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("piece"))
    digests = joined_digests(ends, NODE, "block", ",")

    bases = lane_bases(attempt)
    above = {lane: F.pmod(F.col(lane) - turn_code(lane, attempt) * power(bases[lane], F.col("depth") - 1) % PRIME, F.lit(PRIME)) for lane in LANES}
    parents = nodes.select((F.col("depth") + 1).alias("up_depth"), *[F.col(lane).alias(f"up_{lane}") for lane in LANES],
                           F.col("conv_id").alias("parent_conv_id"))
    placed_nodes = nodes.withColumns({"up_depth": F.col("depth"), **{f"up_{lane}": F.when(F.col("depth") > 0, c) for lane, c in above.items()}})
    return (placed_nodes.join(parents, ["up_depth", *[f"up_{lane}" for lane in LANES]], "left")
            .join(sums, NODE).join(digests, NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
