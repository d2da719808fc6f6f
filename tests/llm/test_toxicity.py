from itertools import product

import numpy as np
from pyspark.sql import functions as F

from berthline.llm import toxicity as tox
from berthline.sources.tables import read_table


def test_marginals_equal_those_of_all_taggings():
    rng = np.random.default_rng(1)
    scores, steps, lengths = rng.normal(0, 2, (3, 5)), rng.normal(0, 1, (2, 2)), np.array([5, 3, 1])
    toxic, pairs = tox.marginals(scores, lengths, steps)
    for row, n in enumerate(lengths):
        weights = {tags: np.exp(sum(scores[row, i] * t for i, t in enumerate(tags)) + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
                   for tags in product((0, 1), repeat=int(n))}
        total = sum(weights.values())
        for i in range(5):
            assert np.isclose(toxic[row, i], sum(w for tags, w in weights.items() if i < n and tags[i]) / total)
        for a, b in product((0, 1), repeat=2):
            assert np.isclose(pairs[row, a, b], sum(w * sum(p == (a, b) for p in zip(tags, tags[1:])) for tags, w in weights.items()) / total)


def test_words_are_found_with_their_offsets():
    names = {f: 1.0 for f in ("trash ", "réeux")}
    texts = ["So, TRASH! ätrash trashy “trash”".encode(), b"", "Réeuxpa no trash".encode()]
    sizes, words = tox.telling_words(texts, tox.first_bytes(list(names)), names)
    assert sizes == [5, 0, 3]
    assert [(w.doc, w.place, texts[w.doc][w.start:w.end].decode()) for w in words] == [
        (0, 1, "TRASH"), (0, 4, "trash"), (2, 0, "Réeuxpa"), (2, 2, "trash")]


def test_held_out_accuracy(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    found = tox.document_toxicity(spark, base)
    assert found.count() == read_table(spark, base, "documents").count()
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == 0 for r in rows if r.toxic == 0) / sum(r.toxic == 0 for r in rows) > 0.97
    assert sum(r.predicted for r in rows if r.toxic == 1) / sum(r.toxic == 1 for r in rows) > 0.9


def test_odd_rows(spark):
    # The documents are made up for the test.
    clean, bad = "the ship will berth at noon and unload. ", "you are all trash and scum today. "
    rows = [(i, clean * (i % 5 + 1), 0) for i in range(60)] + [(i, clean + bad, 1) for i in range(60, 80)]
    labelled = spark.createDataFrame([*rows, (80, None, 0), (81, clean, None), (60, clean + bad, 1), (None, bad, 1)], "doc_id long, text string, toxic int")
    field = tox.learn_field(labelled, labelled.select("doc_id", "toxic"))
    docs = spark.createDataFrame([(1, "É só trash scum", 0.5), (2, None, None), (3, "", 1.0), (4, clean * 50_000, 0.0), (4, clean * 50_000, 0.0),
                                  (None, bad, 0.0)], "doc_id long, text string, score double")
    got = tox.tag_toxicity(docs, field, docs.columns[::2]).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    by_id = {r.row.doc_id: r for r in got}
    assert [tuple(s) for s in by_id[1].passages] == [(5, 15)]
    assert by_id[None].score > 0.5 > max(by_id[i].score for i in (2, 3, 4))


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, "trash", 0)], "doc_id long, text string, toxic int")
    for labelled in (none, none.limit(0), none.withColumn("toxic", F.lit(None).cast("int"))):
        field = tox.learn_field(labelled, labelled)
        assert tox.tag_toxicity(none, field, ["doc_id"]).first().score < 0.5
    assert tox.tag_toxicity(none.limit(0), field, ["doc_id"]).count() == 0
