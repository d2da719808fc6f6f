import random
import re

import numpy as np
import pytest

from berthline.llm import near_dedup
from berthline.llm.components import connected_components
from berthline.llm.near_dedup import dart_signature, drop_near_copies, near_copies


def runs(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else {("", text or "")}


def brute_force(rows, similarity=0.8):
    """Classes by comparing every pair of rows."""
    sets, root = [runs(t) for _, t, *_ in rows], list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= similarity * len(a | b):
                root[find(i)] = find(j)
    return [find(i) for i in range(len(rows))]


@pytest.mark.parametrize("weighted", [False, True])
def test_darts_agree_as_often_as_weighted_sets_overlap(weighted):
    rng = np.random.default_rng(5)
    ids = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
    a, b = (rng.uniform(0.1, 3, 300) if weighted else np.ones(300) for _ in range(2))
    a, b = a * (np.arange(300) < 260), b * (np.arange(300) >= 40)
    sign = lambda w: dart_signature(ids[w > 0], w[w > 0] if weighted else None, 4000)
    agree = (sign(a) == sign(b)).mean()
    assert abs(agree - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def make_rows():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for family in range(25):
        base = [word() for _ in range(rng.choice([3, 6, 40, 300]))]
        for copy in range(rng.choice([1, 2, 5, 40]) if family else 60):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 8])):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows) * 3, rng.choice([" ", ", "]).join(text), "b"))
    return rows + [(9001, None, "b"), (9002, "", "b"), (9003, "!!", "b"), (9004, "??", "b"), (None, rows[0][1], "b"),
                   (0, rows[0][1], "b"), (9005, "w " * 100_000, "b")]


@pytest.mark.parametrize("small_bucket", [16, 1])
def test_classes_match_brute_force(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", small_bucket)
    rows = make_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    got = near_copies(docs).collect()
    classes = {r.doc_id: r.class_id for r in got}
    want = brute_force(rows)
    first = {}
    for (doc_id, *_), c in zip(rows, want):
        first[c] = min(first.get(c, 10 ** 9), doc_id if doc_id is not None else 10 ** 9)
    assert classes == {doc_id: first[c] for (doc_id, *_), c in zip(rows, want)}
    assert sum(r.kept for r in got) == len(set(want))
    assert sum(r.repeats for r in got) == len(rows)
    if small_bucket == 16:
        out = drop_near_copies(docs)
        assert out.columns == docs.columns and out.count() == len(set(want))


@pytest.mark.parametrize("piece", [1000, 30])
def test_copies_within_a_large_family_are_found(spark, monkeypatch, piece):
    """All texts share a template and are just too different; ten pairs are not."""
    monkeypatch.setattr(near_dedup, "PIECE", piece)
    template = " ".join(f"t{i}" for i in range(304))
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    rows = [(i, f"{template} {own(f'a{i}', 40)}") for i in range(200)]
    rows += [(200 + i, f"{template} {own(f'p{i // 2}', 3)} {own(f'b{i}', 37)}") for i in range(20)]
    got = {r.doc_id: r.class_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i if i < 200 else i - i % 2 for i in range(220)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies(docs).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
