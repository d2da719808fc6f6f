import random
from collections import Counter

import pytest

from berthline.llm import repeated_passages as rp
from berthline.llm.suffix_order import suffix_order


def brute_force(texts):
    """Remaining bytes of each text by counting every 200-byte window."""
    counts = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - 199):
            if counts[t[i:i + 200]] > 1:
                gone |= set(range(i, i + 200))
        out.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return out


def make_texts():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (150, 201, 230, 400, 900)]
    out = [text(rng.randrange(600)) + rng.choice(shared)[rng.randrange(30):] + text(rng.randrange(300)) for _ in range(60)]
    base = text(2000)
    out += [base[:i * 90] + "#" + base[i * 90 + 1:] for i in range(8)]
    return out + [None, "", "a" * 199, "b" * 200, "c" * 201, "d" * 3000, shared[4] * 2, out[0], out[0], "ab" * 700]


def test_suffix_order():
    rng = random.Random(1)
    for _ in range(500):
        s = [rng.randrange(rng.choice([1, 2, 5])) + 1 for _ in range(rng.randrange(30))] + [0]
        assert suffix_order(s) == sorted(range(len(s)), key=lambda i: s[i:])


@pytest.mark.parametrize("sorted_bytes", [1 << 20, 2000, 0])
def test_kept_bytes_match_brute_force(spark, monkeypatch, sorted_bytes):
    monkeypatch.setattr(rp, "SORTED_BYTES", sorted_bytes)
    texts = make_texts()
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[3], 1), (5, texts[5], 1), (5, "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark int")
    got = rp.remove_repeats(docs).collect()
    raw = [(t or "").encode() for _, t, _ in rows]
    key = lambda r: (str(r[0]), r[1], r[2])
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got), key=key) == sorted(
        ((row[0], len(t), k) for row, t, k in zip(rows, raw, brute_force(raw))), key=key)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_bytes - len(r.kept) for r in got)


def test_empty_table(spark):
    assert rp.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
