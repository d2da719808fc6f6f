import random
import re

import pytest

from berthline.llm import decontamination
from berthline.llm.decontamination import drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    doc, hit, ids = split(text), set(), set()
    for item_id, item in items:
        w = split(item)
        for window in [w[i:i + 13] for i in range(max(1, len(w) - 12))] if w else []:
            for i in range(len(doc) - len(window) + 1):
                if doc[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    ids.add(str(item_id) if item_id is not None else "null")
    return len(doc), len(hit), sorted(ids), len(hit) > 0 and 20 * len(hit) >= len(doc)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Ünï", "c1", "d", "ß", "E", "𝔘x"]
    text = lambda n: rng.choice([" ", "-", "\n", "_ "]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([2, 3, 13, 14, 30]))) for i in range(12)]
    items += [(3, "b a b"), (None, "zz yy xx"), (90, None), (91, ""), (92, "!?"), (93, "b a b")]
    docs = [(i, text(rng.randrange(60)), 1) for i in range(60)]
    docs += [(100 + i, text(200) + ". " + item + "! " + text(90), 1) for i, (_, item) in enumerate(items[:12])]
    docs += [(200, None, 1), (201, "", 1), (None, "ZZ, yy (xx)", 1), (202, "q " * 100_000 + items[5][1], 1), (1, "zz", 1)]
    return docs, items, (spark.createDataFrame(docs, "doc_id long, text string, n_words int"),
                         spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("automaton_bytes", [8_000_000, 150])
def test_hits_match_brute_force_with_one_or_several_automata(tables, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    docs, items, frames = tables
    got = find_passages(*frames, ["doc_id", "text"]).collect()
    key = lambda r: (str(r[0]), r[1] or "")
    want = sorted(((d, t, *brute_force(t, items)) for d, t, _ in docs), key=key)
    rows = sorted(((r.row.doc_id, r.row.text, r.n_words, r.n_hit, sorted(r.item_ids), r.contaminated) for r in got), key=key)
    assert rows == want
    for r in got:
        assert sum(len(split(r.row.text[s.start:s.end])) for s in r.spans) == r.n_hit


def test_clean_rows_keep_all_columns(spark, tables):
    docs, items, frames = tables
    out = drop_contaminated(*frames)
    assert out.columns == ["doc_id", "text", "n_words"]
    assert out.count() == sum(not brute_force(t, items)[3] for _, t, _ in docs)
    assert drop_contaminated(frames[0].limit(0), frames[1]).count() == 0
    assert drop_contaminated(frames[0], frames[1].limit(0)).count() == len(docs)
