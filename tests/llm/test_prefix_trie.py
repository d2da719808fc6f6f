import hashlib

from pyspark.sql import functions as F

from berthline.llm import prefix_trie as pt

# The turns are made up for the test.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "bye"),
    (2, 0, "user", "hi"), (2, 1, "assistant", "hello"),
    (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "bye"),
    (4, None, None, None), (4, 5, "user", "é" * 50_000), (4, 5, "user", "again"), (None, 0, "user", "lost"),
]
TALKS = "conv_id long, turn long, role string, text string"
BRANCHES = "conv_id long, base_id long, head long"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def nodes(df):
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in df.collect()}


def test_shared_turns(spark):
    got = nodes(pt.prefix_trie(spark.createDataFrame(TURNS, TALKS), spark.createDataFrame([], BRANCHES)))
    hi, hello, bye = 2, 5, 3
    assert got == {
        (1, 0): (None, 4, 2, 2, 2 * hi + 2 * hello + bye, sha("")),
        (1, 1): (1, 3, 1, 1, 2 * hi + 2 * hello + bye, sha("")),
        (1, 2): (1, 3, 1, 1, 2 * hello + bye, sha("2")),
        (1, 3): (1, 2, 0, 1, bye, sha("1,3")),
        (4, 1): (1, 1, 1, 1, 0, sha("")), (4, 2): (4, 1, 1, 1, 0, sha("")), (4, 3): (4, 1, 0, 1, 0, sha("4")),
    }


def test_branches_read_as_their_rebuilt_texts(spark):
    talks = spark.createDataFrame(TURNS, TALKS)
    branches = [(2, 1, 9), (3, 4, 1), (4, 99, 2)]  # beyond the end of 1; one turn of 4; a conversation that is absent
    rebuilt = [(2, *t[1:]) for t in TURNS if t[0] == 1] + [(3, 0, "", "")] + [t for t in TURNS if t[0] == 1]
    rebuilt += [(3, 1 + t[1], *t[2:]) for t in TURNS if t[0] == 3 and t[1]] + [(4, 5, "user", "é" * 50_000)]
    want = nodes(pt.prefix_trie(spark.createDataFrame(rebuilt, TALKS), spark.createDataFrame([], BRANCHES)))
    assert nodes(pt.prefix_trie(talks, spark.createDataFrame(branches, BRANCHES))) == want


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    talks, none = spark.createDataFrame(TURNS, TALKS), spark.createDataFrame([], BRANCHES)
    want, real, tried = nodes(pt.prefix_trie(talks, none)), pt.turn_code, set()

    def weak(lane, attempt):
        tried.add(attempt)
        return F.lit(1).cast("long") if attempt == 0 else real(lane, attempt)
    monkeypatch.setattr(pt, "turn_code", weak)
    assert nodes(pt.prefix_trie(talks, none)) == want
    assert tried == {0, 1}


def test_empty_tables(spark):
    assert pt.prefix_trie(spark.createDataFrame([], TALKS), spark.createDataFrame([], BRANCHES)).count() == 0
