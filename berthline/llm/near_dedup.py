"""Near duplicates with DartMinHash signatures.

A text is the set of its runs of five words. Darts fall at random over the
elements, one per unit of weight and of rank on average; every dart belongs to
one coordinate, and a coordinate keeps its dart of lowest rank. Two texts agree
in a coordinate with the probability of their weighted Jaccard similarity. The
number of darts depends on the length of the signature, not of the text, so
most elements of a long text get none.

Coordinates are joined in bands. Texts that share a band are compared by their
actual elements, and only pairs of at least the wanted similarity are linked.
Equal texts are compared once for all. In each band every text is compared
with one leader, so a group of copies costs one comparison per member. Texts
that share a band but are still apart are then compared pair by pair where they
are few, and with further leaders where they are many, until a round links
nothing new. By then most copies are in one class. What is still apart in such
a band is compared in full: every text outside the band's largest class with
all others, in pieces of limited size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.components import connected_components
from berthline.llm.decisions import keep_decided
from berthline.llm.storage import stored
from berthline.llm.words import words
from berthline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 share none of 20 bands of 4 in 3 of 100,000 cases.
BANDS, ROWS = 20, 4
#: Up to so many texts in a band, all pairs not yet linked are compared.
SMALL_BUCKET = 16
#: Texts on either side of one piece of a large band.
PIECE = 1000
STEP = np.uint64(0x9E3779B97F4A7C15)
SIDE = np.uint64(0xD1B54A32D192ED03)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """The darts of lowest rank per coordinate for elements (64-bit hashes)
    with positive weights, 1 by default.

    An element covers a strip as wide as its weight, cut into columns of width
    1. In each column darts follow one another in rank at exponential
    distances. Darts are thrown up to the rank at which every coordinate
    should have one, then further if one is still without.
    """
    width = np.ones(len(elements))
    columns = elements
    if weights is not None:
        count = np.ceil(weights).astype(np.int64)
        owner = np.repeat(np.arange(len(elements)), count)
        column = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        columns = mixed(elements[owner] + column.astype(np.uint64) * SIDE)
        width = np.minimum(1.0, weights[owner] - column)
    reach = size * (np.log(size) + 2) / width.sum()
    while True:
        base, part, height, thrown = columns, width, np.zeros(len(columns)), 0
        darts, ranks = [], []
        together = int(np.ceil(reach))
        while len(base):
            turn = np.arange(thrown + 1, thrown + together + 1, dtype=np.uint64)
            cell = mixed(base[:, None] + turn * STEP)
            rank = height[:, None] - np.cumsum(np.log(unit(cell)), axis=1)
            dart = mixed(cell ^ SIDE)
            hit = rank <= reach
            if weights is not None:
                hit &= unit(mixed(dart + STEP)) <= part[:, None]
            darts.append(dart[hit])
            ranks.append(rank[hit])
            on = rank[:, -1] <= reach
            base, part, height, thrown = base[on], part[on], rank[on, -1], thrown + together
        dart, rank = np.concatenate(darts), np.concatenate(ranks)
        dart = dart[np.argsort(-rank, kind="stable")]
        signature, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
        place = (dart % np.uint64(size)).astype(np.int64)
        signature[place] = dart  # the last one written has the lowest rank
        filled[place] = True
        if filled.all():
            return signature
        reach *= 2


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        keys = mixed(keys * STEP + row)
    return keys.view(np.int64)


class WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(found: list[bytes], hashes: WordHashes) -> np.ndarray:
    """Distinct hashes of all runs of five words; a shorter text is one run."""
    numbers = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    runs = max(1, len(found) - SHINGLE_WORDS + 1)
    total = np.zeros(runs, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(found))):
        total = total * STEP + numbers[i:i + runs]
    return np.unique(mixed(total))


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        keys, sizes, bands = [], [], []
        for text in batch.column("text"):
            text = text.as_py()
            found = words(text)
            keys.append(xxhash.xxh3_128_digest(b" ".join(found) if found else b"\0" + text))
            elements = shingles(found, hashes) if found else []
            sizes.append(len(elements))
            bands.append(band_keys(dart_signature(elements)) if found else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("digest"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int32()),
             pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "digest", "text_key", "n_elements", "bands"])


def element_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingles(words(t.as_py()), hashes).astype(np.uint32).view(np.int32) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int32()))],
                                         names=["node", "elements"])


def similar_pairs(pairs: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose elements are similar enough."""
    side = lambda end: elements.select(F.col("node").alias(end), F.col("elements").alias(f"{end}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(shared >= similarity * (F.size("a_set") + F.size("b_set") - shared)).select(*pairs.columns))


def candidate_pairs(members: DataFrame, turn: int, similarity: float) -> DataFrame:
    """Pairs of texts of different components that share a band, to compare in
    round ``turn``. ``members``: ``bucket``, its ``size``, ``node``,
    ``n_elements``, ``root`` of the node's component and ``links`` so far.

    First every text meets the text of its band that comes first in an order
    common to all bands, so that it meets the same one again and again. Later
    leaders are drawn at random, those with many links more often."""
    columns = ["node", "n_elements", "root"]
    side = lambda end, at="": [F.col(f"{at}{c}").alias(f"{end}_{c}") for c in columns]
    chance = (F.xxhash64(F.lit(turn), "bucket", "node").cast("double") / 2.0 ** 64) + 0.5
    draw = F.xxhash64("node").cast("double") if turn == 0 else -F.log(chance) / (F.col("links") + 1)
    led = members if turn == 0 else members.where(F.col("size") > SMALL_BUCKET)
    leaders = led.groupBy("bucket").agg(F.min(F.struct(draw.alias("draw"), *columns)).alias("leader"))
    pairs = led.join(leaders, "bucket").select(*side("a"), *side("b", "leader."))
    if turn == 1:
        few = members.where(F.col("size") <= SMALL_BUCKET)
        pairs = pairs.unionByName(few.select("bucket", *side("a")).join(few.select("bucket", *side("b")), "bucket")
                                  .where("a_node < b_node").drop("bucket"))
    alike = F.least("a_n_elements", "b_n_elements") >= similarity * F.greatest("a_n_elements", "b_n_elements")
    return (pairs.where("a_root != b_root").where(alike)
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), "a_root", "b_root").distinct())


def compare_piece(similarity: float) -> Callable:
    """A function that compares the texts with ``asks`` with all others of one
    piece. It returns one link for each text and class found."""
    def compare(piece: pa.Table) -> pa.Table:
        asks = piece["asks"].to_numpy()
        nodes, roots = piece["node"].to_numpy(), piece["root"].to_numpy()
        sets = piece["elements"].combine_chunks()
        ends = sets.offsets.to_numpy()
        values, sizes = sets.values.to_numpy(), np.diff(ends)
        owner = np.repeat(np.arange(len(nodes)), sizes)
        held = np.flatnonzero(~asks[owner])
        held = held[np.argsort(values[held], kind="stable")]
        known, owner = values[held], owner[held]
        links = []
        for one in np.flatnonzero(asks):
            own = np.sort(values[ends[one]:ends[one + 1]])
            start = np.searchsorted(known, own)
            count = np.searchsorted(known, own, "right") - start
            found = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared = np.bincount(owner[found], minlength=len(nodes))
            alike = np.flatnonzero((shared >= similarity * (sizes[one] + sizes - shared)) & (roots != roots[one]) & ~asks)
            for other in alike[np.unique(roots[alike], return_index=True)[1]]:
                links.append((nodes[one], nodes[other], roots[one], roots[other]))
        return pa.table([pa.array(c, pa.int64()) for c in np.array(links, np.int64).reshape(-1, 4).T],
                        names=["a", "b", "a_root", "b_root"])
    return compare


def remaining_links(members: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Links between texts of different components in large bands, found by
    comparing every such pair. ``members`` as for :func:`candidate_pairs`."""
    large = members.where(F.col("size") > SMALL_BUCKET)
    classes = large.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    bands = (classes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n"))
             .where("n > most.n")
             .select("bucket", F.col("most.root").alias("largest"), F.ceil(F.col("n") / PIECE).alias("pieces"),
                     F.ceil((F.col("n") - F.col("most.n")) / PIECE).alias("asking")))
    texts = large.select("bucket", "node", "root").join(bands, "bucket")
    place = lambda n: F.pmod(F.xxhash64("node"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    held = texts.select("bucket", place(F.col("pieces")).alias("piece"), every("asking").alias("part"), "node", "root",
                        F.lit(False).alias("asks"))
    asking = texts.where("root != largest").select("bucket", every("pieces").alias("piece"), place(F.col("asking")).alias("part"),
                                                   "node", "root", F.lit(True).alias("asks"))
    return (held.unionByName(asking).join(elements, "node").select("bucket", "piece", "part", "node", "root", "asks", "elements")
            .groupBy("bucket", "piece", "part").applyInArrow(compare_piece(similarity), "a long, b long, a_root long, b_root long")
            .distinct())


def linked_classes(members: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``root`` for all ``members``: the components formed by links
    between texts that share a band."""
    nodes = stored(members.select("node", F.col("node").alias("root"), F.lit(0).cast("long").alias("links")).distinct(),
                   "classes-so-far")
    turn, last = 0, False
    while not last:
        pairs = candidate_pairs(members.join(nodes, "node"), turn, similarity)
        found = stored(similar_pairs(pairs, elements, similarity), "links")
        if turn > 0 and found.isEmpty():
            found, last = stored(remaining_links(members.join(nodes, "node"), elements, similarity), "links"), True
        joined = connected_components(found.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
        more = found.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("more"))
        nodes = stored(nodes.join(joined.toDF("root", "top"), "root", "left").join(more, "node", "left")
                       .select("node", F.coalesce("top", "root").alias("root"),
                               (F.col("links") + F.coalesce("more", F.lit(0))).alias("links")), "classes-so-far")
        turn += 1
    return nodes.select("node", "root")


def near_copies(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For every document, its class of near duplicates.

    Two texts are linked when their sets of five-word runs have a Jaccard
    similarity of at least ``similarity``; a class is what links connect.
    Words are runs of letters and digits, lower-cased. ``class_id`` is the
    class's smallest ``doc_id``, ``class_size`` its number of rows and ``kept``
    whether the row is the one that stays.

    A text of one to four words is one run. Texts without words are alike only
    if they are equal; null counts as empty. Rows that repeat both id and text
    come back as one row whose ``repeats`` says how many there were
    (``digest`` tells texts of one id apart). Other columns are ignored. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = documents.select("doc_id", F.xxhash64("text").alias("digest"), text.alias("text"))
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, digest long, text_key binary, "
              "n_elements int, bands array<long>")
    sketches = stored(rows.mapInArrow(sketch, schema), "dart-sketches")
    texts = stored(sketches.groupBy("text_key").agg(F.min(F.struct("doc_id", "digest", "n_elements", "bands")).alias("one"))
                   .select("text_key", "one.*").withColumn("node", F.monotonically_increasing_id()), "distinct-texts")
    banded = texts.select("node", "n_elements", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(shared, "bucket"), "shared-bands")
    compared = stored(texts.join(members.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "digest"),
                      "compared-texts")
    # What is looked up here grows with the documents, so it is never broadcast.
    found = rows.alias("r").join(compared.alias("c").hint("merge"), F.col("r.doc_id").eqNullSafe(F.col("c.doc_id"))
                                 & (F.col("r.digest") == F.col("c.digest"))).select("c.node", "r.text")
    elements = stored(found.mapInArrow(element_sets, "node long, elements array<int>").dropDuplicates(["node"]), "elements")
    roots = linked_classes(members, elements, similarity)
    classes = texts.join(roots, "node", "left").select("text_key", F.coalesce("root", "node").alias("root"))
    labelled = stored(sketches.join(classes, "text_key").groupBy("doc_id", "digest", "root")
                      .agg(F.count("*").alias("repeats")), "labelled-documents")
    sizes = stored(labelled.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first"),
                                                F.sum("repeats").alias("class_size")), "classes")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    return labelled.join(sizes, "root").select("doc_id", F.col("first.doc_id").alias("class_id"), "class_size",
                                               kept.alias("kept"), "digest", "repeats")


def drop_near_copies(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row, with all columns, of each class of :func:`near_copies`."""
    return keep_decided(documents, near_copies(documents, similarity), F.xxhash64("text"))


def near_copy_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_copies(read_table(spark, base_dir, "documents"))
