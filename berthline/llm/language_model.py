"""Scoring texts with a weighted backoff automaton.

The model is an n-gram model over lower-cased words, smoothed towards shorter
histories: p(w | h) = (c(hw) + PRIOR p(w | h')) / (c(h) + PRIOR), where c counts
training texts and h' is h without its first word. The states of the automaton
are the word sequences seen in training. An arc reads one word and leads to the
longest state that ends there. A state without an arc for the next word has a
failure arc to the state without its first word, at the price PRIOR / (c(h) + PRIOR).

Every sequence of the training texts is in the automaton, so it grows with the
corpus and is never in one place. Texts are dealt into blocks, in which words are
numbers. Each block asks for the counts of its own sequences, which are added up
by ranges of their hashes, and reads its texts with the answers. A word is known
by its range and 48 more bits of its hash, a longer sequence by 40 more. As there
are as many ranges as blocks, a range holds about a million sequences however
large the corpus, and one in a million is mistaken for another.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.near_dedup import STEP, mixed
from berthline.llm.storage import stored
from berthline.sources.tables import read_table

ORDER = 3
#: How many observations the shorter history's opinion is worth; best for texts kept from training.
PRIOR = 128.0
#: Bytes of text after which a block ends.
BLOCK_BYTES = 6_000_000
#: The token after the last word of a text; no word is empty.
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end."""
    found = text.lower().split()
    found.append(END)
    return found


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers compressed byte by byte: first all lowest bytes, then all
    second ones. High bytes of small or sorted numbers take almost no space."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


class Numbers(dict):
    """Words numbered in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


BLOCK = "block long, n_training long, sizes binary, training binary, vocabulary binary, tokens binary"


def deal_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of texts: their ids, numbers of tokens and whether they
    are for training, the hashes of the block's words, and all tokens as numbers
    of these words."""
    ids, training, found, words, held = [], [], [], Numbers(), 0

    def block() -> pa.RecordBatch:
        sizes = np.array([len(t) for t in found])
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
        columns = [pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([int(sizes[training].sum())], pa.int64()),
                   *(pa.array([data], pa.binary()) for data in (packed(sizes), packed(np.array(training)), hashes.tobytes(),
                                                                packed(np.concatenate(found)))),
                   pa.array([ids], pa.list_(kind))]
        return pa.RecordBatch.from_arrays(columns, names=["block", "n_training", "sizes", "training", "vocabulary", "tokens", "ids"])

    for batch in batches:
        kind = batch.schema.field("doc_id").type
        for doc_id, text, counts in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                        batch.column("training").to_pylist()):
            if held > BLOCK_BYTES:
                yield block()
                ids, training, found, words, held = [], [], [], Numbers(), 0
            text = tokens(text.as_py())
            found.append(np.fromiter(map(words.__getitem__, text), np.uint32, len(text)))
            held += sum(map(len, text)) + len(text)
            ids.append(doc_id)
            training.append(bool(counts))
    if ids:
        yield block()


def sequences(sizes: np.ndarray, vocabulary: np.ndarray, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``ORDER`` words: the hashes of a block's distinct sequences, and
    which of them ends at each token; -1 where the text has only just begun."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = [(vocabulary, words)]
    for m in range(1, ORDER):
        (hashes, which), at = found[-1], np.flatnonzero(place >= m)
        pairs, inverse = np.unique(which[at - 1] * len(vocabulary) + words[at], return_inverse=True)
        start, last = np.divmod(pairs, len(vocabulary))
        longer = np.full(len(words), -1)
        longer[at] = inverse
        found.append((mixed(hashes[start] * STEP + vocabulary[last]), longer))
    return found


def opened(row: dict) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """The texts' numbers of tokens and the sequences of a block, and the order
    in which it asks for them: single words by their hashes, then all others."""
    sizes = unpacked(row["sizes"]).astype(np.int64)
    levels = sequences(sizes, np.frombuffer(row["vocabulary"], np.uint64), unpacked(row["tokens"]).astype(np.int64))
    longer = np.concatenate([hashes for hashes, _ in levels[1:]])
    return sizes, levels, np.concatenate([np.argsort(levels[0][0]), np.argsort(longer) + len(levels[0][0])])


def ask(n_ranges: int) -> Callable:
    """A function for ``mapInArrow`` that lists the distinct sequences of each
    block with their occurrences in training, one row per range of hashes.
    Ranges from ``n_ranges`` on hold sequences of several words. Codes are
    sorted and given by their distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            sizes, levels, order = opened(row)
            counted = np.repeat(unpacked(row["training"]) > 0, sizes)
            n = np.concatenate([np.bincount(which[counted & (which >= 0)], minlength=len(hashes)) for hashes, which in levels])
            hashes = np.concatenate([hashes for hashes, _ in levels])[order]
            longer = order >= len(levels[0][0])
            ranges = (((hashes >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)) + longer * np.uint64(n_ranges)
            within = hashes * np.uint64(n_ranges)  # the place in the range, as a fraction of 2 ** 64
            codes = within >> np.where(longer, np.uint64(24), np.uint64(16))
            present, starts = np.unique(ranges, return_index=True)
            pieces = list(zip(starts, [*starts[1:], len(ranges)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(present.astype(np.int64)), pa.array([row["block"]] * len(present), pa.int64()),
                 pa.array([packed(np.diff(codes[i:j], prepend=np.uint64(0))) for i, j in pieces], pa.binary()),
                 pa.array([packed(n[order[i:j]]) for i, j in pieces], pa.binary())], names=["part", "block", "codes", "n"])
    return run


def add_counts(lists: pa.Table) -> pa.Table:
    """Add up the counts of one range of hashes and answer each block in the
    order of its list. ``n_known`` of the first row has the range's number of
    different sequences in training."""
    codes = [np.cumsum(unpacked(c.as_py()), dtype=np.uint64) for c in lists["codes"]]
    _, which = np.unique(np.concatenate(codes), return_inverse=True)
    total = np.bincount(which, np.concatenate([unpacked(n.as_py()) for n in lists["n"]])).astype(np.int64)
    n_known = [int(np.count_nonzero(total)), *[0] * (len(codes) - 1)]
    answers = np.split(total[which], np.cumsum([len(c) for c in codes])[:-1])
    return pa.table([lists["part"], lists["block"], pa.array(n_known, pa.int64()), pa.array(map(packed, answers), pa.binary())],
                    names=["part", "block", "n_known", "n"])


def traverse(sizes: np.ndarray, prices: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Read all texts of a block from left to right, side by side, and add up
    what their steps cost. A text's state is the number of words it remembers.
    ``prices[s, i]`` is the log-probability of token i from a state of s words,
    failure arcs included; ``known[i]`` is the longest state that ends there."""
    longest_first = np.argsort(-sizes, kind="stable")
    at = (np.cumsum(sizes) - sizes)[longest_first]
    reading = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), "right")
    state, score = np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
    for n in reading.tolist():
        here, now = at[:n], state[:n]
        score[:n] += prices[now, here]
        np.minimum(now + 1, known[here], out=now)
        here += 1
    result = np.empty(len(sizes))
    result[longest_first] = score
    return result


def scorer(total: int) -> Callable:
    """A function that scores the texts of a block with the answers to it.
    ``total`` is the denominator of single words' probabilities."""
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.drop_columns("ids").to_pylist()[0]
        sizes, levels, order = opened(row)
        counts = np.empty(len(order), np.int64)
        counts[order] = np.concatenate([unpacked(n.as_py()) for n in answers.sort_by("part")["n"]])
        counts = np.split(counts, np.cumsum([len(hashes) for hashes, _ in levels])[:-1])
        counts = [np.append(n, 0)[which] for n, (_, which) in zip(counts, levels)]
        p, known = [(counts[0] + 1) / total], np.where(counts[0] > 0, 1, 0)
        for m in range(1, ORDER):
            p.append((counts[m] + PRIOR * p[-1]) / (np.roll(counts[m - 1], 1) + PRIOR))
            if m < ORDER - 1:
                known[counts[m] > 0] = m + 1
        prices, starts = np.log10(p), np.cumsum(sizes) - sizes
        return pa.table([block["ids"].combine_chunks().flatten(), pa.array(sizes),
                         pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), starts)),
                         pa.array(np.add.reduceat(prices[0], starts)), pa.array(traverse(sizes, prices, known))],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under a model of the rows for which
    ``training`` holds.

    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, with a
    token's count c, all N and the V distinct training tokens; ``score`` is
    the automaton's, which backs off to the same probabilities. ``n_known``
    counts tokens seen in training, ``train_tokens`` is N.

    Null texts count as empty and have one token, the end. Repeated rows are
    documents of their own. Other columns are ignored. Without training rows
    every token has probability 1; an empty table gives an empty result.
    """
    rows = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
                            training.alias("training"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(deal_blocks, f"{BLOCK}, ids array<{kind}>"), "text-blocks")
    n_blocks, n_tokens = blocks.agg(F.count("*"), F.coalesce(F.sum("n_training"), F.lit(0))).first()
    lists = blocks.drop("ids").mapInArrow(ask(max(1, n_blocks)), "part long, block long, codes binary, n binary")
    answers = stored(lists.groupBy("part").applyInArrow(add_counts, "part long, block long, n_known long, n binary"),
                     "sequence-counts")
    n_distinct = answers.where(F.col("part") < n_blocks).agg(F.coalesce(F.sum("n_known"), F.lit(0))).first()[0]
    scores = blocks.groupBy("block").cogroup(answers.select("part", "block", "n").groupBy("block")).applyInArrow(
        scorer(n_tokens + n_distinct + 1),
        f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents under a model trained on six sevenths of them."""
    scores = score_texts(read_table(spark, base_dir, "documents"), ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
