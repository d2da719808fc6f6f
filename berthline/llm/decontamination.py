"""Benchmark passages in training text, found with one Aho-Corasick automaton.

Texts and benchmark items are reduced to lower-case words. Every window of 13
consecutive item words is a pattern; an item of fewer words is one pattern.
Each task builds the automaton once and reads every text once. Documents are
never shuffled: rows pass through the scan with all their columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.storage import stored
from berthline.llm.words import FOLD, words
from berthline.sources.tables import read_table

WINDOW = 13
#: Item text that one automaton may cover; its patterns take about 13 times that.
AUTOMATON_BYTES = 8_000_000
RESULT = "item_ids array<string>, word_ranges array<struct<first:int,last:int>>, spans array<struct<start:int,end:int>>"


def patterns(items: list[tuple[str, bytes]]) -> dict[str, tuple[int, list[str]]]:
    """Every window of the items' words as `` w1 w2 ... ``, with its number of
    words and the ids of the items that hold it."""
    held: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        found = words(text)
        for i in range(max(1, len(found) - WINDOW + 1) if found else 0):
            held[tuple(found[i:i + WINDOW])].add(item_id)
    return {f" {b' '.join(w).decode('latin-1')} ": (len(w), sorted(ids)) for w, ids in held.items()}


def original_spans(text: bytes, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Code-point offsets in the original text of ranges of words."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([0], (np.frombuffer(text.translate(FOLD), np.uint8) != 32).view(np.int8), [0]))
    edges = np.diff(inside)
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    starts, ends = points[np.flatnonzero(edges == 1)], points[np.flatnonzero(edges == -1)]
    return [{"start": int(starts[a]), "end": int(ends[b])} for a, b in ranges]


def scanner(wanted: dict[str, tuple[int, list[str]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that adds what ``wanted`` hits to what
    earlier scans of the same rows found."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for pattern, value in wanted.items():
            automaton.add_word(pattern, value)
        if wanted:
            automaton.make_automaton()

        def hits(text: bytes, items: list[str], ranges: list[dict[str, int]]):
            found = words(text)
            line = b" ".join([b"", *found, b""]) if found else b""
            matches = list(automaton.iter(line.decode("latin-1"))) if wanted and found else []
            if not matches:
                return len(found), items, ranges, None
            spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            after = np.searchsorted(spaces, [end for end, _ in matches])
            cover = np.zeros(len(found) + 1, np.int64)
            np.add.at(cover, after, -1)
            np.add.at(cover, after - [size for _, (size, _) in matches], 1)
            for r in ranges:
                cover[r["first"]] += 1
                cover[r["last"] + 1] -= 1
            edges = np.diff(np.concatenate(([0], (np.cumsum(cover) > 0).view(np.int8))))
            merged = list(zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - 1).tolist()))
            return (len(found), sorted({*items, *(i for _, (_, ids) in matches for i in ids)}),
                    [{"first": a, "last": b} for a, b in merged], original_spans(text, merged))

        for batch in batches:
            texts, items, ranges, spans = (batch.column(c) for c in ("text", "item_ids", "word_ranges", "spans"))
            out = [hits(t.as_py(), i.as_py(), r.as_py()) for t, i, r in zip(texts, items, ranges)]
            news = {"n_words": [o[0] for o in out], "item_ids": [o[1] for o in out], "word_ranges": [o[2] for o in out],
                    "spans": [s.as_py() if o[3] is None else o[3] for o, s in zip(out, spans)]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(news[f.name], f.type) if f.name in news else batch.column(f.name) for f in batch.schema],
                schema=batch.schema)
    return scan


def find_passages(documents: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """One row per document: column ``row`` with the columns of ``keep``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a pattern),
    ``item_ids`` (items with such patterns), ``spans`` (where, in code points
    of the original text) and ``contaminated``.

    A document is contaminated when at least a twentieth of its words is hit.
    Null and empty texts have no words. Items without words have no pattern;
    an item without id is called ``null``. Repeated rows are judged one by
    one. Other columns do not matter. A benchmark of more than
    ``AUTOMATON_BYTES`` is split among several automata, one scan each.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"),
                             F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // AUTOMATON_BYTES) or 1
    names = [c.split()[0] for c in RESULT.split(", ")]
    found = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.lit(0).cast("long").alias("n_words"),
        *[F.array().cast(c.split(" ", 1)[1]).alias(n) for n, c in zip(names, RESULT.split(", "))])
    for part in range(parts):
        share = items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        wanted = patterns([(r.item_id, bytes(r.text)) for r in share.collect()])
        found = found.mapInArrow(scanner(wanted), found.schema)
        if part + 1 < parts:
            found = stored(found, "benchmark-hits")
    n_hit = F.aggregate("word_ranges", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return (found.withColumn("n_hit", n_hit)
            .select("row", "n_words", "n_hit", "item_ids", "spans",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, that are not contaminated."""
    return find_passages(documents, benchmark, documents.columns).where("NOT contaminated").select("row.*")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages and whose."""
    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), ["doc_id"])
    items = F.array_join(F.array_sort("item_ids"), ",")
    return found.select("row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), "contaminated", "item_ids", "spans")
