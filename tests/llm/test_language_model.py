import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from berthline.llm import language_model as lm
from berthline.sources.tables import read_table


def make_rows():
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "B", "c", "dé", "e", "x%d" % rng.randrange(40)])
    rows = [(i, rng.choice([" ", "\n", "  "]).join(word() for _ in range(rng.randrange(30))), 0) for i in range(120)]
    return rows + [(200, None, 0), (201, "", 0), (202, "new words only", 0), (None, "a b c", 0), (5, "other a", 0),
                   (203, "a b q q", 0), (203, "a b q q", 0), (204, "a b " * 50_000, 0)]


def plain_model(texts):
    """Probability of a word after a history, by the definition of the smoothing."""
    grams = Counter(tuple(t[i:i + m]) for t in texts for m in (1, 2, 3) for i in range(len(t) - m + 1))
    words = {g[0]: n for g, n in grams.items() if len(g) == 1}
    total = sum(words.values()) + len(words) + 1

    def p(history, word):
        if not history:
            return (words.get(word, 0) + 1) / total
        return (grams[*history, word] + lm.PRIOR * p(history[1:], word)) / (grams[history] + lm.PRIOR)
    return p, words


@pytest.mark.parametrize("block_bytes", [500, 6_000_000])
def test_scores_match_the_definition(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lm, "BLOCK_BYTES", block_bytes)
    rows = make_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    got = lm.score_texts(docs, F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))).collect()
    train = [lm.tokens((t or "").encode()) for i, t, _ in rows if i is None or i % 4 != 1]
    n = sum(map(len, train))
    p, counts = plain_model(train)
    want = []
    for doc_id, text, _ in rows:
        t = lm.tokens((text or "").encode())
        score = sum(math.log10(p(tuple(t[max(0, i - 2):i]), w)) for i, w in enumerate(t))
        base = sum(math.log10(p((), w)) for w in t)
        want.append((str(doc_id), len(t), sum(w in counts for w in t), n, base, score))
    found = [(str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got]
    assert len(found) == len(want)
    for a, b in zip(sorted(found), sorted(want)):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-9)
    for history in [(), (b"a",), (b"a", b"b"), (b"never", b"a")]:
        assert sum(p(history, w) for w in counts) + p(history, b"never") == pytest.approx(1)


def test_numbers_survive_packing():
    for numbers in ([], [0], [2 ** 64 - 1, 0, 255, 256]):
        assert lm.unpacked(lm.packed(np.array(numbers, np.uint64))).tolist() == numbers


def test_sequences_seen_once_count_in_a_large_corpus(spark):
    docs = spark.createDataFrame([(1, "w " * 700_000), (2, "seldom seen words"), (3, "words seen seldom")],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") < 3).collect()}
    assert got[2].score > got[3].score > got[3].base_score - 1 and got[2].score > got[2].base_score + 3


def test_no_training_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.n_tokens, r.n_known, r.base_score, r.score) for r in lm.score_texts(docs, F.lit(False)).collect()} == {
        (3, 0, 0.0, 0.0), (1, 0, 0.0, 0.0)}
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_model_beats_single_words_on_held_out_texts(spark, data_root):
    got = lm.document_scores(spark, f"{data_root}/sf0.01")
    ids = [r.doc_id for r in read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id").collect()]
    rows = got.collect()
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)
