"""Toxic passages, tagged by a linear-chain conditional random field.

Labels say whether a document is toxic, not where. So telling features are
sought first: words and word beginnings that occur in toxic documents far more
often than in others. In a toxic document, words with such a feature are
labelled toxic; all other words are clean. From these labelled words the field
learns how much each feature, and a toxic neighbour, tell about a word.

To score a text, forward and backward messages give every word's probability
of being toxic. Words above a threshold, joined where they touch, are the
offending passages. The document's score weighs how many toxic words are
expected, the most telling one and the length: a single doubtful word means
less in a long text.

A text is read in chains of ``CHAIN`` words, all chains of a batch at once.
Only chains that hold a telling feature need messages; the others count for
nothing, and most words are passed by after a look at their first three bytes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.storage import stored
from berthline.llm.words import FOLD
from berthline.sources.tables import read_table

CHAIN = 16
#: Word beginnings of these lengths are features, and so is the whole word.
STARTS = range(3, 8)
#: At most this many labelled documents are learned from, and features kept.
SAMPLE_DOCUMENTS = 5_000
MAX_FEATURES = 20_000
#: How sure a feature has to be (log-likelihood ratio) and how much more often
#: it has to occur in toxic documents to mark a word as toxic.
LEAST_EVIDENCE = 15.0
TELLING_ODDS = 8.0
#: Bytes of text looked at together.
SLICE = 4 << 20
#: Signs and punctuation beyond ASCII, which are no part of words.
SIGNS = re.compile(rb"\xC2[\x80-\xBF]|\xE2[\x80-\xBF]{2}")


class Field(NamedTuple):
    """What was learned: a feature's weight by name, the weight that every word
    has, the weights of the steps between clean (0) and toxic (1) words, and
    the weights of a document's evidence."""
    features: dict[str, float]
    bias: float
    steps: np.ndarray
    document: tuple[float, ...] = (-10.0, 0.0, 0.0, 0.0)


class Word(NamedTuple):
    doc: int
    place: int
    start: int
    end: int
    features: list[str]


def folded(text: bytes) -> bytes:
    """Every byte in its place, with spaces for all that is between words."""
    if b"\xC2" in text or b"\xE2" in text:
        text = SIGNS.sub(lambda m: b" " * len(m[0]), text)
    return text.translate(FOLD)


def features(word: bytes) -> list[str]:
    """The whole word, marked by a space at its end, and its beginnings."""
    letters = word.decode("utf-8", "ignore").lower()
    return [f"{letters} ", *(letters[:n] for n in STARTS if n <= len(letters))]


def first_bytes(names: list[str]) -> np.ndarray:
    """Whether a word that starts with three given bytes can have a feature."""
    table = np.zeros(1 << 24, bool)
    for name in names:
        for form in (name, name.upper(), name.capitalize()):
            a, b, c = folded(form.encode())[:3].ljust(3)
            table[a << 16 | b << 8 | c] = True
    return table


def telling_words(texts: list[bytes], table: np.ndarray, names: dict[str, float]) -> tuple[list[int], list[Word]]:
    """How many words each text has, and those with a feature in ``names``."""
    joined = b" " + b" ".join(map(folded, texts)) + b"   "
    letters = np.frombuffer(joined, np.uint8)
    starts = np.flatnonzero((letters[1:] != 32) & (letters[:-1] == 32)) + 1
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, begins)
    three = letters[starts].astype(np.int32) << 16 | letters[starts + 1].astype(np.int32) << 8 | letters[starts + 2]
    found = []
    hits = np.flatnonzero(table[three])
    docs = np.searchsorted(begins, starts[hits], "right") - 1
    for hit, doc, start in zip(hits.tolist(), docs.tolist(), starts[hits].tolist()):
        end = joined.index(b" ", start)
        if known := [f for f in features(joined[start:end]) if f in names]:
            found.append(Word(doc, hit - int(first[doc]), start - int(begins[doc]), end - int(begins[doc]), known))
    return np.diff(first).tolist(), found


def sliced(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch, about ``SLICE`` bytes at a time, null as empty."""
    at, held, size = 0, [], 0
    for i, text in enumerate(batch.column("text")):
        held.append((text.as_py() or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= SLICE or i == batch.num_rows - 1:
            yield at, held
            at, held, size = i + 1, [], 0


def marginals(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains (rows) of word scores: each word's probability of being toxic
    and the expected number of steps of each kind, per chain."""
    n, width = scores.shape
    potential = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -50, 50))], axis=2)
    inside = np.arange(width) < lengths[:, None]
    step = np.exp(steps)
    forward, backward = np.empty((n, width, 2)), np.ones((n, width, 2))
    forward[:, 0] = potential[:, 0]
    forward[:, 0] /= forward[:, 0].sum(1, keepdims=True)
    for t in range(1, width):
        forward[:, t] = forward[:, t - 1] @ step * potential[:, t]
        forward[:, t] /= forward[:, t].sum(1, keepdims=True)
    for t in range(width - 2, -1, -1):
        message = (backward[:, t + 1] * potential[:, t + 1]) @ step.T
        backward[:, t] = np.where(inside[:, t + 1, None], message / message.sum(1, keepdims=True), 1.0)
    both = forward * backward
    toxic = np.where(inside, both[:, :, 1] / both.sum(2), 0.0)
    pair = forward[:, :-1, :, None] * step * (backward * potential)[:, 1:, None, :]
    pair /= pair.sum((2, 3), keepdims=True)
    return toxic, (pair * inside[:, 1:, None, None]).sum(1)


def feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic documents of a batch each feature occurs."""
    for batch in batches:
        found = (Counter(), Counter())
        for text, toxic in zip(batch.column("text"), batch.column("toxic")):
            words = set(folded((text.as_py() or "").encode("utf-8", "replace")).split())
            found[toxic.as_py()].update({f for word in words for f in features(word)})
        names = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in found)],
                                         names=["feature", "clean", "toxic"])


def telling_features(sample: DataFrame) -> dict[str, float]:
    """Features that occur more often in toxic documents than chance allows,
    with how many times more often."""
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_toxic:
        return {}
    counts = sample.mapInArrow(feature_counts, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 1")
    seen, share = F.col("clean") + F.col("toxic"), n_toxic / (n_clean + n_toxic)
    surprise = lambda have, expected: F.when(have > 0, have * F.log(have / expected)).otherwise(0.0)
    evidence = 2 * (surprise(F.col("toxic"), seen * share) + surprise(F.col("clean"), seen * (1 - share)))
    odds = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / (n_clean + 1))
    kept = (counts.select("feature", evidence.alias("evidence"), odds.alias("odds"))
            .where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("odds") > 1))
            .orderBy(F.col("evidence").desc(), "feature").limit(MAX_FEATURES))
    return {r.feature: r.odds for r in kept.collect()}


def labelled_chains(telling: dict[str, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut texts into chains, each as its length and its telling words:
    ``place:label:feature,feature``. Most chains are equal."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = first_bytes(list(telling))
        for batch in batches:
            chains, labels = Counter(), batch.column("toxic").to_pylist()
            for at, texts in sliced(batch):
                sizes, words = telling_words(texts, table, telling)
                marked = {}
                for word in words:
                    toxic = labels[at + word.doc] == 1 and max(telling[f] for f in word.features) >= TELLING_ODDS
                    marked.setdefault((word.doc, word.place // CHAIN), []).append(
                        f"{word.place % CHAIN}:{int(toxic)}:{','.join(word.features)}")
                for (doc, chain), found in marked.items():
                    chains[";".join([str(min(CHAIN, sizes[doc] - chain * CHAIN)), *found])] += 1
                for doc, size in enumerate(sizes):
                    for chain in range(0, -(-size // CHAIN)):
                        if (doc, chain) not in marked:
                            chains[str(min(CHAIN, size - chain * CHAIN))] += 1
            yield pa.RecordBatch.from_arrays([pa.array(list(chains), pa.string()), pa.array(list(chains.values()), pa.int64())],
                                             names=["chain", "n"])
    return cut


def fit_field(chains: list[tuple[str, int]], names: list[str], rounds: int = 60, rate: float = 0.3, penalty: float = 0.5) -> Field:
    """Maximise the likelihood of the labelled chains, each counted as often as
    it occurs, by gradient steps of adapted size."""
    place = {name: i for i, name in enumerate(names)}
    width, lengths, times = CHAIN, np.empty(len(chains), np.int64), np.array([n for _, n in chains], float)
    labels = np.zeros((len(chains), width), np.int64)
    cells, used = [], []
    for row, (chain, _) in enumerate(chains):
        length, *marked = chain.split(";")
        lengths[row] = int(length)
        for word in filter(None, marked):
            at, label, found = word.split(":")
            labels[row, int(at)] = int(label)
            for name in found.split(","):
                cells.append(row * width + int(at))
                used.append(place[name])
    cells, used = np.array(cells, np.int64), np.array(used, np.int64)
    inside = np.arange(width) < lengths[:, None]
    kinds = labels[:, :-1] * 2 + labels[:, 1:]
    seen = np.array([(times[:, None] * (inside[:, 1:] & (kinds == k))).sum() for k in range(4)])
    weights = np.zeros(len(names) + 5)
    weights[len(names)] = -5.0
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        scores = np.bincount(cells, weights[used], len(chains) * width).reshape(-1, width) + weights[len(names)]
        toxic, pairs = marginals(scores, lengths, weights[len(names) + 1:].reshape(2, 2))
        miss = (labels - toxic) * times[:, None]
        gradient = np.concatenate((np.bincount(used, miss.ravel()[cells], len(names)), [miss[inside].sum()],
                                   seen - (pairs * times[:, None, None]).sum(0).ravel())) - penalty * weights
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        weights += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return Field(dict(zip(names, weights.tolist())), float(weights[len(names)]), weights[len(names) + 1:].reshape(2, 2))


def evidence(expected: np.ndarray, top: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """What a document's score is made of. Length only counts together with
    words that were found, so texts without any all have the same score."""
    return np.stack([np.ones(len(top)), np.log(expected + 1e-3), top, top * np.log(n_words + 1.0)], axis=1)


def fit_documents(rows: list, penalty: float = 0.1) -> tuple[float, ...]:
    """Logistic regression of the labels on the evidence, by Newton steps."""
    toxic, expected, top, n_words = np.array([tuple(r) for r in rows], float).T
    x, weights = evidence(expected, top, n_words), np.zeros(4)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(4)
        weights += np.linalg.solve(curve, x.T @ (toxic - chance) - penalty * weights)
    return tuple(weights.tolist())


def learn_field(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Field:
    """Learn from ``documents`` (``doc_id``, ``text``) by ``labels`` (``doc_id``,
    ``toxic`` 0 or 1). Of more than ``sample_documents`` labels, those with the
    smallest hash are taken, so that only their texts move. Without toxic
    documents the field finds nothing toxic."""
    ids = (labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_documents))
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic").repartition(32), "labelled-sample")
    telling = telling_features(sample)
    if not telling:
        return Field({}, -50.0, np.zeros((2, 2)))
    chains = sample.mapInArrow(labelled_chains(telling), "chain string, n long").groupBy("chain").agg(F.sum("n").alias("n"))
    field = fit_field(sorted((r.chain, r.n) for r in chains.collect()), sorted(telling))
    found = tag_words(sample, field, ["toxic"]).select("row.toxic", "expected", "top", "n_words")
    return field._replace(document=fit_documents(found.collect()))


def tagger(field: Field, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = first_bytes(list(field.features))
        for batch in batches:
            expected, top = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            n_words, passages = [], [[] for _ in range(batch.num_rows)]
            for at, texts in sliced(batch):
                sizes, words = telling_words(texts, table, field.features)
                n_words += sizes
                rows = {}
                for word in words:
                    rows.setdefault((word.doc, word.place // CHAIN), len(rows))
                if not rows:
                    continue
                cells = ([rows[w.doc, w.place // CHAIN] for w in words], [w.place % CHAIN for w in words])
                scores = np.full((len(rows), CHAIN), field.bias)
                scores[cells] += [sum(field.features[f] for f in w.features) for w in words]
                lengths = np.array([min(CHAIN, sizes[doc] - chain * CHAIN) for doc, chain in rows])
                chances = marginals(scores, lengths, field.steps)[0][cells]
                docs = np.array([w.doc for w in words]) + at
                np.add.at(expected, docs, chances)
                np.maximum.at(top, docs, chances)
                for word, chance in zip(words, chances.tolist()):
                    if chance >= threshold:
                        passages[at + word.doc].append(word)
                for doc, text in enumerate(texts):
                    passages[at + doc] = joined_words(text, passages[at + doc])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(expected), pa.array(top), pa.array(n_words, pa.int64()),
                 pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["row", "expected", "top", "n_words", "passages"])
    return tag


def joined_words(text: bytes, words: list[Word]) -> list[dict]:
    """Code points of the words, joined where no other word is between."""
    spans, last, byte, point = [], -2, 0, 0
    for word in words:
        start = point + len(text[byte:word.start].decode("utf-8", "replace"))
        end = start + len(text[word.start:word.end].decode("utf-8", "replace"))
        if word.place == last + 1:
            spans[-1]["end"] = end
        else:
            spans.append({"start": start, "end": end})
        last, byte, point = word.place, word.end, end
    return spans


def tag_words(documents: DataFrame, field: Field, keep: list[str], threshold: float = 0.5) -> DataFrame:
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text")
    return rows.mapInArrow(tagger(field, threshold), f"row {rows.schema['row'].dataType.simpleString()}, expected double, top double, "
                           "n_words long, passages array<struct<start:int,end:int>>")


def tag_toxicity(documents: DataFrame, field: Field, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """One row per document: ``row`` with the columns of ``keep``, its ``score``
    from 0 to 1 and its toxic ``passages`` (code points, end excluded).

    Null texts count as empty; texts without a telling word all get one score.
    Only ``text`` is looked at. Repeated rows and empty tables need no special care.
    """
    base, expected, top, length = map(F.lit, field.document)
    weight = base + expected * F.log(F.col("expected") + 1e-3) + top * F.col("top") + length * F.col("top") * F.log(F.col("n_words") + 1.0)
    return tag_words(documents, field, keep, threshold).select("row", (1 / (1 + F.exp(-weight))).alias("score"), "passages")


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels."""
    documents = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    field = learn_field(documents, labels)
    tagged = tag_toxicity(documents, field, ["doc_id"])
    return tagged.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
