from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from berthline.llm import language_id as lid
from berthline.sources.tables import read_table


def test_trigrams_of_pieces_equal_those_of_the_whole(monkeypatch):
    text = "Ab, cdé  fgh! " * 20
    whole = Counter(np.concatenate(list(lid.trigrams(text))).tolist())
    monkeypatch.setattr(lid, "PIECE", 7)
    assert Counter(np.concatenate(list(lid.trigrams(text))).tolist()) == whole


def test_held_out_accuracy(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    got = lid.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out").cache()
    assert got.where("lang_pred = lang").count() / got.count() > 0.97
    assert got.where("score < 0 OR score > 1").count() == 0
    assert docs.count() == lid.document_languages(spark, f"{data_root}/sf0.01").count()


@pytest.fixture(scope="module")
def small(spark):
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der hund und die katze", "de", "x"), (3, None, "en", "x"),
            (4, "", None, "x"), (5, "123 !?", "de", "x"), (None, "The CAT", None, "x"), (1, "the cat and the dog", "en", "x"),
            (6, "die katze " * 200_000, None, "x"), (7, "a", "en", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_odd_rows(spark, small):
    profiles = lid.learn_profiles(small)
    assert profiles.languages == ["de", "en"]
    got = {(r.row.doc_id): (r.lang_pred, r.score) for r in lid.predict_language(small, profiles, ["doc_id"]).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5, None, 6)] == ["en", "de", "und", "und", "und", "en", "de"]
    assert got[3][1] == 0.0
    kept = lid.drop_unidentified(small)
    assert kept.columns == small.columns and {r.doc_id for r in kept.collect()} >= {1, 2, None, 6}
    assert kept.where("doc_id IN (3, 4, 5)").count() == 0


def test_no_labels_and_no_rows(spark, small):
    unlabelled = small.withColumn("lang", F.lit(None).cast("string"))
    assert lid.learn_profiles(unlabelled).languages == []
    assert lid.drop_unidentified(unlabelled).where("doc_id IN (3, 4, 5)").count() == 0
    assert lid.drop_unidentified(small.limit(0)).count() == 0


def test_unlearned_languages_go_and_short_texts_stay(spark, data_root):
    """Random letters of a script without a profile resemble no language."""
    known = read_table(spark, f"{data_root}/sf0.001", "documents").select("doc_id", "text", "lang")
    draw = np.random.default_rng(5)
    greek = lambda n: "".join(draw.choice(list("αβγδεζηθικλμνξοπρστυφχψω "), n))
    foreign = [(-1 - i, greek(60 + 20 * i), None) for i in range(200)]
    short = [(10_000, "Yes.", None), (10_001, "No", None), (10_002, "rruera " * 30, None)]
    kept = lid.drop_unidentified(known.unionByName(spark.createDataFrame(foreign + short, known.schema)))
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len([i for i in ids if i < 0]) <= 2
    assert {10_000, 10_001, 10_002} <= ids
    letters = known.where(F.col("text").rlike(r"\p{L}"))
    assert ids >= {r.doc_id for r in letters.select("doc_id").collect()}


def test_vectors_of_texts_in_pieces_equal_plain_sums(monkeypatch):
    texts = ["Ab cdé fgh " * 9, "", "12", "ab", "xyz ab cd " * 30]
    want = [sum((lid.trigram_vectors(c).sum(axis=0) for c in lid.trigrams(t)), np.zeros(lid.DIMENSIONS)) for t in texts]
    profiles = lid.Profiles(["a"], np.ones((1, lid.DIMENSIONS), np.float32) / lid.DIMENSIONS ** 0.5)
    cosines = [max(0.0, v.sum() / lid.DIMENSIONS ** 0.5 / max(np.linalg.norm(v), 1e-9)) for v in want]
    monkeypatch.setattr(lid, "PIECE", 50)
    monkeypatch.setattr(lid, "STEP", 3)
    got = lid.classify(texts, profiles).to_pylist()
    assert [r["score"] for r in got] == pytest.approx(cosines, abs=1e-5)
    assert [r["lang_pred"] for r in got] == ["a", "und", "und", "a", "a"]
