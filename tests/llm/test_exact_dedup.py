import hashlib
import re
from collections import defaultdict

import pytest

from berthline.llm.exact_dedup import drop_exact_copies, exact_copies

ROWS = [(1, "a  b", "x"), (2, "a b", "y"), (3, None, None), (4, "", "z"), (5, "c" * 40_000, None),
        (6, "c" * 39_999 + "d", None), (7, "c" * 40_000, None), (8, "a\t\nb", None), (9, " a b", None),
        (None, "only", None), (None, "a b", None), (10, "ünïcödé " * 900, None), (11, "ünïcödé\t" * 900, None),
        (12, "twice", None), (12, "twice", None), (13, "c" * 8192, None), (14, "c" * 8193, None)]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = set()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out |= {(i, keep, len(ids), i == keep, digest) for i in ids}
    return out


@pytest.mark.parametrize("hash_bits", [48, 2])
def test_groups_match_brute_force_even_with_few_hash_buckets(spark, hash_bits):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, name string")
    got = exact_copies(docs, block_bytes=8192 if hash_bits == 48 else 1000, hash_bits=hash_bits)
    rows = [tuple(r)[:5] for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(ROWS)


def test_dropping_copies_keeps_one_row_of_each_text_with_all_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, name string")
    out = drop_exact_copies(docs)
    assert out.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in out.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in ROWS})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(docs).count() == 0
    assert drop_exact_copies(docs).count() == 0


def test_columns_of_any_name_survive(spark):
    docs = spark.createDataFrame([(1, "a b", 7, 1, True), (2, "a  b", 8, 2, False)], "doc_id long, text string, row_key_ int, row_place_ int, row_kept_ boolean")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "a b", 7, 1, True)]
