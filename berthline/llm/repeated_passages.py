"""Removal of passages that occur more than once in the corpus.

Every byte inside a 200-byte string that also starts anywhere else is removed.
Equal strings must meet in one place to be found. Each 200-byte window is
dealt out by its rarest mark, the smallest hash among its 32-byte pieces;
neighbouring windows mostly share it and travel together as one stretch.

Most marks occur at one place in the corpus: their windows cannot repeat, and no
text is moved for them. Where all stretches of a mark are repeated as a whole,
nothing is left to find either. The stretches of the remaining marks are put
together and their suffixes sorted by grouping, which brings equal windows
next to each other. A mark with very many different stretches, such as a
phrase that countless texts contain, would fill one task; its windows are
matched one by one instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.storage import stored
from berthline.llm.suffix_order import suffix_order
from berthline.sources.tables import read_table

LENGTH = 200
PIECE = 32
#: Windows in one stretch at most, so that monotonous text does not make long ones.
LONGEST = 512
#: Bytes of different stretches up to which a mark's suffixes are sorted together.
SORTED_BYTES = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
RANGES = "array<struct<first:int,last:int>>"


def piece_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of all 32-byte pieces, by doubling their length."""
    h, factor, size = text.astype(np.uint64) + np.uint64(1), FACTOR, 1
    while size < PIECE:
        h = h[:-size] * np.uint64(factor) + h[size:]
        factor, size = factor * factor % 2 ** 64, size * 2
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def several_places(hashes: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Which stretches may hold their mark more than once, and so repeat
    within themselves: there are more places with its hash than stretches."""
    places = hashes[hashes <= mark.max()]
    known, stretches_of = np.unique(mark, return_counts=True)
    at = np.minimum(np.searchsorted(known, places), len(known) - 1)
    found = np.bincount(at[known[at] == places], minlength=len(known))
    return (found > stretches_of)[np.searchsorted(known, mark)]


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First windows, numbers of windows and marks of a text's stretches, and
    whether they may repeat within themselves."""
    if len(text) < LENGTH:
        return *[np.empty(0, np.int64)] * 3, np.empty(0, bool)
    hashes = piece_hashes(np.frombuffer(text, np.uint8))
    low, size, width = hashes, 1, LENGTH - PIECE + 1
    while size * 2 <= width:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    if width > size:
        low = np.minimum(low[:size - width], low[width - size:])
    first = np.concatenate(([0], np.flatnonzero(low[1:] != low[:-1]) + 1))
    windows = np.diff(np.append(first, len(low)))
    if windows.max() > LONGEST:
        cuts = -(-windows // LONGEST)
        owner = np.repeat(np.arange(len(first)), cuts)
        step = (np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * LONGEST
        first, windows = first[owner] + step, np.minimum(windows[owner] - step, LONGEST)
    return first, windows, low[first].view(np.int64), several_places(hashes, low[first])


def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each mark occurs, per batch; twice for a stretch that may
    repeat within itself."""
    for batch in batches:
        found = []
        for text in batch.column("text"):
            _, _, mark, inner = stretches(text.as_py())
            found += [mark, mark[inner]]
        mark, n = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(mark), pa.array(n.astype(np.int64))], names=["mark", "n"])


def located_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every stretch with its document, place, mark and a hash of its bytes."""
    for batch in batches:
        rows, parts = [], []
        for i, text in enumerate(batch.column("text")):
            text = text.as_py()
            first, windows, mark, inner = stretches(text)
            digests = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in
                       zip(first.tolist(), (first + windows + LENGTH - 1).tolist())]
            rows.append(np.full(len(first), i))
            parts.append((first, windows, mark, np.array(digests, np.uint64).view(np.int64), inner))
        first, windows, mark, digest, inner = map(np.concatenate, zip(*parts)) if parts else [[]] * 5
        owner = pa.array(np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(owner), batch.column("digest").take(owner), pa.array(first, pa.int32()),
             pa.array(windows, pa.int32()), pa.array(mark, pa.int64()), pa.array(digest, pa.int64()),
             pa.array(inner, pa.bool_())],
            names=["doc_id", "digest", "first", "windows", "mark", "stretch", "inner"])


def ranges(flags: np.ndarray) -> list[dict[str, int]]:
    """Runs of set flags as first and last place."""
    edges = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return [{"first": a, "last": b} for a, b in
            zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - 1).tolist())]


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its 200-byte windows start more than once in
    all ``texts``: equal windows are neighbours in the order of suffixes."""
    joined, symbols, starts = b"".join(t + b"\0" for t in texts), [], []
    for text in texts:
        starts.append(len(symbols))
        symbols.extend(b + 2 for b in text)
        symbols.append(1)
    symbols.append(0)
    whole = bytearray(len(symbols))
    for start, text in zip(starts, texts):
        whole[start:start + len(text) - LENGTH + 1] = b"\1" * (len(text) - LENGTH + 1)
    found, before, last = np.zeros(len(symbols), bool), -1, b""
    for i in suffix_order(symbols):
        if whole[i]:
            window = joined[i:i + LENGTH]
            if window == last:
                found[before] = found[i] = True
            before, last = i, window
    return [found[start:start + len(text) - LENGTH + 1] for start, text in zip(starts, texts)]


def comparable(mark: int, texts: list[bytes]) -> list[bool]:
    """Which stretches of a mark can share a window with another one. A window
    holds the mark and 168 more bytes, so at least 84 on one side of it; both
    stretches then agree on the mark and those 84 bytes."""
    side = (LENGTH - PIECE) // 2
    sides = []
    for text in texts:
        places = np.flatnonzero(piece_hashes(np.frombuffer(text, np.uint8)).view(np.int64) == mark).tolist()
        before = {(0, text[i - side:i + PIECE]) for i in places if i >= side}
        after = {(1, text[i:i + PIECE + side]) for i in places if i + PIECE + side <= len(text)}
        sides.append((before | after, len(places) > 1))
    often = Counter(part for parts, _ in sides for part in parts)
    return [several or any(often[part] > 1 for part in parts) for parts, several in sides]


def sort_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of stretches that arrive in order of their marks."""
    held: list[tuple[int, int, bytes]] = []

    def solve() -> pa.RecordBatch:
        found = repeated_windows([text for *_, text in held]) if held else []
        return pa.RecordBatch.from_arrays(
            [pa.array([m for m, *_ in held], pa.int64()), pa.array([s for _, s, _ in held], pa.int64()),
             pa.array([ranges(f) for f in found], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
            names=["mark", "stretch", "repeated"])

    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("mark", "stretch", "text"))))
    for mark, group in groupby(rows, key=itemgetter(0)):
        group = list(group)
        held += [row for row, keep in zip(group, comparable(mark, [text for *_, text in group])) if keep]
        if sum(len(text) for *_, text in held) > 100_000:
            yield solve()
            held = []
    yield solve()


def window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A 128-bit hash of every window of the stretches."""
    for batch in batches:
        for mark, stretch, text in zip(*(batch.column(c).to_pylist() for c in ("mark", "stretch", "text"))):
            n = len(text) - LENGTH + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([mark] * n), pa.array([stretch] * n), pa.array(range(n), pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(text[i:i + LENGTH]) for i in range(n)], pa.binary())],
                names=["mark", "stretch", "place", "window"])


def match_windows(texts: DataFrame) -> DataFrame:
    """As :func:`sort_stretches`, for marks with very many stretches."""
    windows = texts.mapInArrow(window_hashes, "mark long, stretch long, place int, window binary")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    return (windows.join(again, "window").groupBy("mark", "stretch")
            .agg(F.transform(F.array_sort(F.collect_set("place")), lambda i: F.struct(i.alias("first"), i.alias("last")))
                 .alias("repeated")))


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Per document with repeats (``doc_id`` and ``digest`` of its text), the
    ranges of 200-byte windows that also start elsewhere."""
    texts = documents.select("doc_id", "digest", "text")
    often = (texts.select("text").mapInArrow(marks, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))
             .where("n > 1").select("mark"))
    schema = (f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, digest long, first int, windows int, "
              "mark long, stretch long, inner boolean")
    shared = stored(texts.mapInArrow(located_stretches, schema).join(often, "mark"), "shared-stretches")
    distinct = stored(shared.groupBy("mark", "stretch")
                      .agg(F.count("*").alias("n"), F.max("inner").alias("inner"),
                           F.min(F.struct("doc_id", "digest", "first", "windows")).alias("at")),
                      "distinct-stretches")
    # Still open are marks with a stretch that occurs once, beside others or repeating within itself.
    open_marks = (distinct.groupBy("mark").agg(F.count("*").alias("different"), F.min("n").alias("least"),
                                               F.max("inner").alias("inner"), F.sum(F.col("at.windows") + LENGTH - 1).alias("size"))
                  .where("(different > 1 OR inner) AND least = 1").select("mark", "size"))
    wanted = (distinct.join(open_marks, "mark").groupBy("at.doc_id", "at.digest")
              .agg(F.collect_list(F.struct("mark", "stretch", "size", "at.first", "at.windows")).alias("cuts")))
    same = F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.digest") == F.col("w.digest"))
    # What is looked up in the texts grows with them, so it is never broadcast.
    cut = (texts.alias("t").join(wanted.alias("w").hint("merge"), same).select("t.text", F.explode("w.cuts").alias("c"))
           .select("c.mark", "c.stretch", "c.size",
                   F.substring("text", F.col("c.first") + 1, F.col("c.windows") + LENGTH - 1).alias("text")))
    cut = stored(cut.dropDuplicates(["mark", "stretch"]), "open-stretches")
    small = (cut.where(F.col("size") <= SORTED_BYTES).repartition("mark").sortWithinPartitions("mark")
             .mapInArrow(sort_stretches, f"mark long, stretch long, repeated {RANGES}"))
    found = small.unionByName(match_windows(cut.where(F.col("size") > SORTED_BYTES)))
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("windows") - 1).alias("last")))
    judged = (shared.join(distinct.select("mark", "stretch", "n"), ["mark", "stretch"])
              .join(found.where(F.size("repeated") > 0), ["mark", "stretch"], "left")
              .withColumn("repeated", F.when(F.col("n") > 1, whole).otherwise(F.col("repeated")))
              .where("repeated IS NOT NULL"))
    moved = F.transform("repeated", lambda r: F.struct((r["first"] + F.col("first")).alias("first"),
                                                       (r["last"] + F.col("first")).alias("last")))
    return judged.groupBy("doc_id", "digest").agg(F.flatten(F.collect_list(moved)).alias("repeated"))


def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated windows out of the texts."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, removed, sizes = [], [], []
        for text, repeated in zip(batch.column("text"), batch.column("repeated")):
            text, repeated = text.as_py(), repeated.as_py()
            sizes.append(len(text))
            if not repeated:
                kept.append(text)
                removed.append([])
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, [r["first"] for r in repeated], 1)
            np.add.at(edges, [r["last"] + LENGTH for r in repeated], -1)
            covered = np.cumsum(edges)[:-1] > 0
            kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
            removed.append([{"start": r["first"], "end": r["last"] + 1} for r in ranges(covered)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` of its UTF-8 text, the
    ``removed`` runs of bytes (end excluded) and the ``kept`` bytes.

    A byte is removed when a 200-byte string that covers it also starts
    somewhere else, in the same document or another; strings are judged on the
    texts as given and never span two documents. All places of a repeated
    passage go, so a document with a twin loses everything from 200 bytes on.
    What is kept may begin or end within a character.

    Null counts as empty; texts under 200 bytes stay whole. Repeated rows are
    documents of their own. Other columns are ignored. An empty table gives an
    empty result.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("digest"),
                             F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    same = F.col("t.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("t.digest") == F.col("r.digest"))
    rows = texts.alias("t").join(repeated_ranges(texts).alias("r").hint("merge"), same, "left").select(
        "t.doc_id", "t.text", "r.repeated")
    schema = (f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
              "removed array<struct<start:long,end:long>>, kept binary")
    return rows.mapInArrow(strip, schema)


def unique_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere and a digest of the rest."""
    found = remove_repeats(read_table(spark, base_dir, "documents"))
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", taken.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), "removed")
