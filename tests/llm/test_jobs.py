"""The jobs over whole tables against plain Python over the same rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from berthline.llm import (
    decontamination, exact_dedup, language_model, repeated_passages, secret_scan, web_archive,
)
from berthline.sources.tables import read_table

SPACE = re.compile(rb"[\x20\x09-\x0D]+")
sha = lambda b: hashlib.sha256(b).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, base):
    return {r.doc_id: (r.text or "").encode() for r in read_table(spark, base, "documents").select("doc_id", "text").collect()}


def test_exact_copy_groups(spark, base, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[SPACE.sub(b" ", t)].append(i)
    want = {(i, min(ids), len(ids), i == min(ids), sha(t)) for t, ids in groups.items() for i in ids}
    got = exact_dedup.exact_copy_groups(spark, base).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want and len(got) == len(want)


def test_benchmark_contamination(spark, base, texts):
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for r in read_table(spark, base, "benchmark").collect():
        w = word.findall((r.text or "").encode().lower())
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(str(r.item_id))
    sizes = {len(w) for w in windows}
    want = {}
    for doc_id, t in texts.items():
        w, hit, items = word.findall(t.lower()), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        want[doc_id] = (len(w), len(hit), len(items), sha(",".join(sorted(items)).encode()),
                        len(hit) > 0 and 20 * len(hit) >= len(w))
    got = decontamination.benchmark_contamination(spark, base).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == want
    assert any(v[4] for v in want.values())


def test_secret_spans(spark, base, texts):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = {}
    for doc_id, t in texts.items():
        t = t.decode()
        spans = [[(m.start(), 0, m.end(), "assign") for m in assign.finditer(t) if len(m[2]) >= 12],
                 [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18],
                 [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16]]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(sum(spans, [])))
        want[doc_id] = (*map(len, spans), sha(listed.encode()))
    got = secret_scan.secret_spans(spark, base).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got} == want


def test_page_archives(spark, base):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, base, "pages").collect()}
    last = {}
    for i in sorted(pages):
        last[pages[i]] = i
    want = {i: (len(h), hashlib.sha1(h).hexdigest(), *(("revisit", last[h]) if len(h) >= 1000 and last[h] != i else ("response", None)))
            for i, h in pages.items()}
    got = web_archive.page_archive_round_trip(spark, base).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want


def test_unique_passages(spark, base, texts):
    counts = Counter(hash(t[i:i + 200]) for t in texts.values() for i in range(len(t) - 199))
    want = {}
    for doc_id, t in texts.items():
        kept, runs, end, at = [], 0, 0, 0
        for i in range(len(t) - 199):
            if counts[hash(t[i:i + 200])] > 1:
                if i > end or not runs:
                    kept.append(t[at:i])
                    runs += 1
                end = at = i + 200
        kept = b"".join([*kept, t[at:]])
        want[doc_id] = (len(t), len(t) - len(kept), runs, sha(kept))
    got = repeated_passages.unique_passages(spark, base).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_document_scores(spark, base, texts):
    tokens = {i: [*t.lower().split(), b""] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total = sum(counts.values())
    got = language_model.document_scores(spark, base).collect()
    assert len(got) == len(texts)
    for r in got:
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(t), sum(w in counts for w in t), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), rel_tol=1e-9)
