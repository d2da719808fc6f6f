"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds the
vectors of its letters, each rotated by its place. A text is the bundle (sum)
of its trigrams' vectors, and so is a language's profile over all labelled
texts. A text gets the language whose profile has the largest cosine with it.

Profiles are sums, so tasks add up their own texts and Spark adds the sums;
what reaches the driver is one vector per language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.sources.tables import read_table

DIMENSIONS = 1024
#: Letters share 1023 vectors by code point; 0 stands for all that is between words.
LETTERS = 1024
SEED = 20
#: Letters held at once, so that very long texts need no more memory.
PIECE = 1 << 18
#: Texts whose vectors are bundled together, and distinct trigrams per step.
TEXTS_BITS, STEP = 7, 2048
#: A cosine with a profile of another language is noise around 0 with a standard
#: deviation of 1 / sqrt(DIMENSIONS). Texts below so many deviations resemble none.
NOISE_DEVIATIONS = 3.5
#: Fewer distinct trigrams, as in very short texts and in one word repeated
#: over and over, are too few to tell a language from noise.
TELLING_TRIGRAMS = 40
#: Profiles are sent to every task, so their number has a bound.
MAX_LANGUAGES = 2000
UNKNOWN = "und"


class Profiles(NamedTuple):
    languages: list[str]
    vectors: np.ndarray


@lru_cache(1)
def letter_classes() -> np.ndarray:
    """For every code point, the number of its lower-case letter's vector."""
    table = np.zeros(0x110000, np.int16)
    for point in range(0x110000):
        if (letter := chr(point)).isalpha():
            table[point] = 1 + ord(letter.lower()[0]) % (LETTERS - 1)
    return table


@lru_cache(1)
def letter_vectors() -> np.ndarray:
    """The letters' vectors, rotated for the first, second and third place."""
    signs = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return np.stack([np.roll(signs, 2 - place, axis=1) for place in range(3)])


def trigram_vectors(codes: np.ndarray) -> np.ndarray:
    first, second, third = letter_vectors()
    return (first[codes >> 20] * second[codes >> 10 & 1023] * third[codes & 1023]).astype(np.float32)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Codes of all trigrams around a letter, words set apart by one gap."""
    classes = letter_classes()
    for at in range(0, len(text), PIECE):
        piece = text[max(0, at - 1):at + PIECE + 1]
        letters = classes[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
        if at == 0:
            letters = np.concatenate(([0], letters))
        if at + PIECE >= len(text):
            letters = np.concatenate((letters, [0]))
        middle = letters[1:-1]
        yield ((letters[:-2] << 20) | (middle << 10) | letters[2:])[middle > 0]


def profile_rows(lang: str, counts: Counter) -> pa.RecordBatch:
    """The bundle of counted trigrams, one row per dimension."""
    codes, n = np.fromiter(counts, np.int64, len(counts)), np.fromiter(counts.values(), np.float64, len(counts))
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(codes), STEP):
        total += n[at:at + STEP] @ trigram_vectors(codes[at:at + STEP])
    return pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
                                       pa.array(total)], names=["lang", "place", "value"])


def partial_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the texts' vectors per language, over the rows of one task. A
    language with very many distinct trigrams gives several sums."""
    counts: dict[str, Counter] = defaultdict(Counter)
    waiting: dict[str, list[np.ndarray]] = defaultdict(list)
    held = 0

    def count_waiting() -> None:
        for lang, codes in waiting.items():
            found, n = np.unique(np.concatenate(codes), return_counts=True)
            counts[lang].update(dict(zip(found.tolist(), n.tolist())))
        waiting.clear()

    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            for codes in trigrams(text.as_py()):
                waiting[lang.as_py()].append(codes)
                held += len(codes)
                if held > PIECE:
                    count_waiting()
                    held = 0
                    for full in [name for name, found in counts.items() if len(found) > PIECE]:
                        yield profile_rows(full, counts.pop(full))
    count_waiting()
    for lang, found in counts.items():
        yield profile_rows(lang, found)


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles from all rows of ``labelled`` (text, lang) that have both."""
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sums = (rows.mapInArrow(partial_profiles, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("vector")))
    found = sorted(sums.limit(MAX_LANGUAGES + 1).collect(), key=lambda r: r.lang)
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    vectors = np.array([[v.value for v in r.vector] for r in found], np.float32).reshape(len(found), DIMENSIONS)
    return Profiles([r.lang for r in found], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def add_trigrams(vectors: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Add trigrams to the vectors of their texts and return how many distinct
    ones each text has. A key is a trigram's code followed by the number of its
    text in ``TEXTS_BITS`` bits."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(first, append=len(keys))
    codes, texts = keys[first] >> TEXTS_BITS, keys[first] & (1 << TEXTS_BITS) - 1
    new = np.diff(codes, prepend=-1) > 0
    column, distinct = np.cumsum(new) - 1, codes[new]
    for at in range(0, len(distinct), STEP):
        part = slice(*np.searchsorted(column, (at, at + STEP)))
        counts = np.zeros((len(vectors), min(STEP, len(distinct) - at)), np.float32)
        counts[texts[part], column[part] - at] = times[part]
        vectors += counts @ trigram_vectors(distinct[at:at + STEP])
    return np.bincount(texts, minlength=len(vectors))


def classify(texts: list[str], profiles: Profiles) -> pa.StructArray:
    """The best language of each of up to 128 texts, its cosine and the
    number of distinct trigrams, counted anew in each piece of a long text."""
    vectors, distinct = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), np.int64)
    waiting, held = [np.empty(0, np.int64)], 0
    for i, text in enumerate(texts):
        for codes in trigrams(text):
            waiting.append(codes << TEXTS_BITS | i)
            held += len(codes)
            if held > PIECE:
                distinct += add_trigrams(vectors, np.concatenate(waiting))
                waiting, held = waiting[:1], 0
    distinct += add_trigrams(vectors, np.concatenate(waiting))
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if profiles.languages:
        cosines = (vectors @ profiles.vectors.T) / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        known = distinct > 0
        names[known] = np.array(profiles.languages, object)[cosines.argmax(axis=1)[known]]
        scores[known] = np.clip(cosines.max(axis=1)[known], 0, 1)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(distinct)],
                                      names=["lang_pred", "score", "trigrams"])


def language_of(text: Column, profiles: Profiles) -> Column:
    """Language, cosine and number of distinct trigrams of a text. Only the texts go
    through Python; the rows they belong to stay in Spark."""
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [classify([t.as_py() or "" for t in batch[at:at + (1 << TEXTS_BITS)]], profiles)
                     for at in range(0, len(batch), 1 << TEXTS_BITS)]
            yield pa.concat_arrays(parts or [classify([], profiles)])
    # Marked as not deterministic so that Spark runs it once per text, whatever reads the result.
    return F.arrow_udf(predict, "lang_pred string, score double, trigrams long").asNondeterministic()(text)


def predict_language(documents: DataFrame, profiles: Profiles, keep: list[str]) -> DataFrame:
    """One row per document: ``row`` with the columns of ``keep``, ``lang_pred``,
    ``score``, the cosine with that language's profile, from 0 to 1, and the
    number of distinct ``trigrams``.

    Null texts and texts without a letter get ``und`` and 0, and so does every
    text if there are no profiles. Of equal cosines the first language in
    alphabetical order wins. Only ``text`` is looked at. Repeated rows and
    empty tables need no special care.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    return documents.select(row, language_of(F.col("text"), profiles).alias("found")).select("row", "found.*")


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def drop_unidentified(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, that are in a known language.

    Profiles are learned from the labelled rows. A text goes if it has no
    letter, or at least ``TELLING_TRIGRAMS`` distinct trigrams and no profile
    that it resembles more than noise would. Texts with fewer stay, since they
    score low in any language. Without labels only texts without letters go."""
    profiles = learn_profiles(documents)
    if not profiles.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(documents, profiles, documents.columns)
    short = (F.col("trigrams") > 0) & (F.col("trigrams") < TELLING_TRIGRAMS)
    return found.where(short | (F.col("score") > NOISE_DEVIATIONS / DIMENSIONS ** 0.5)).select("row.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, base_dir, "documents")
    profiles = learn_profiles(documents.where(~held_out(F.col("doc_id"))))
    found = predict_language(documents, profiles, ["doc_id"])
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
