import re
from collections import defaultdict

import pytest

from berthline.llm.mixing import DOMAIN_WEIGHTS, leaf_budgets, mix_documents, source_mixture
from berthline.sources.tables import read_table


def fill(children, budget):
    """Raise the level until the children, each full at its capacity, use the budget."""
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        used = sum(min(cap, level * weight) for weight, cap in children.values())
        low, high = (level, high) if used < budget else (low, level)
    return {k: min(cap, level * weight) for k, (weight, cap) in children.items()}


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [(["a", "en", "x"], 10), (["a", "en", "y"], 1000), (["a", "de", "x"], 500), (["b", "en", "x"], 5000)],
        "node array<string>, tokens long")
    targets = spark.createDataFrame(
        [(["a"], 0.5), (["b"], 0.5), (["a", "en"], 0.5), (["a", "de"], 0.5), (["a", "en", "x"], 0.5),
         (["a", "en", "y"], 0.5)], "node array<string>, weight double")
    got = {tuple(r.node): r.budget for r in leaf_budgets(leaves, 3, 1000, 1, 1.0, targets).collect()}
    assert got == {("a", "en", "x"): 10, ("a", "en", "y"): 240, ("a", "de", "x"): 250, ("b", "en", "x"): 500}
    short = {tuple(r.node): r.budget for r in leaf_budgets(leaves, 3, 4000, 1, 1.0, targets).collect()}
    assert short == {("a", "en", "x"): 10, ("a", "en", "y"): 1000, ("a", "de", "x"): 500, ("b", "en", "x"): 2490}


def test_budgets_match_repeated_passes(spark):
    caps = {f"s{i}": (1 + i % 5, 37 * (i * i % 11) + 5) for i in range(12)}
    leaves = spark.createDataFrame([([k], c) for k, (_, c) in caps.items()], "node array<string>, tokens long")
    targets = spark.createDataFrame([([k], float(w)) for k, (w, _) in caps.items()],
                                    "node array<string>, weight double")
    for budget in (50, 500, 1500, 10_000):
        want = fill(caps, min(budget, sum(c for _, c in caps.values())))
        got = {r.node[0]: r.budget for r in leaf_budgets(leaves, 1, budget, 1, 1.0, targets).collect()}
        assert all(abs(got[k] - want[k]) <= 1 for k in caps)


@pytest.mark.parametrize("ratio", [0.3, 1.0, 2.5])
def test_every_leaf_meets_its_budget_within_one_document(spark, ratio):
    rows = [(i, "w " * (i % 9 + 1) + ("| x" if i % 4 == 0 else ""), "en" if i % 3 else None,
             "big" if i % 3 == 1 else f"s{i % 7}", "old") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node string")
    out = mix_documents(docs, budget_ratio=ratio, max_epochs=3).collect()
    assert all(1 <= r.copies <= 3 and r.node == "old" for r in out)
    tokens = {r[0]: len(r[1].split()) for r in rows}
    total, used = sum(tokens.values()), sum(tokens[r.doc_id] * r.copies for r in out)
    leaves = defaultdict(set)
    for r in rows:
        leaves[" | " in r[1], r[2], r[3]].add(r[0])
    assert total * ratio - 12 * len(leaves) <= used <= total * ratio
    copies = {r.doc_id: r.copies for r in out}
    for ids in leaves.values():
        assert max(copies.get(i, 0) for i in ids) - min(copies.get(i, 0) for i in ids) <= 1


def test_odd_rows_and_empty_table(spark):
    schema = "doc_id long, text string, lang string, source string, copies string"
    rows = [(None, "a b", None, None, "7"), (1, None, "en", "s", None), (2, "", "en", "s", None),
            (3, "a", "en", "s", None), (3, "a", "en", "s", None)]
    out = mix_documents(spark.createDataFrame(rows, schema)).collect()
    assert {r.doc_id for r in out} >= {None, 3} and all(isinstance(r.copies, int) for r in out)
    assert mix_documents(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_leaf_of_the_corpus_meets_its_target(spark, data_root, folder):
    """Budgets flow down the tree as in plain Python; a leaf may miss its own by one document."""
    leaves, longest = defaultdict(int), defaultdict(int)
    for r in read_table(spark, f"{data_root}/{folder}", "documents").select("text", "lang", "source").collect():
        node = ("table" if " | " in (r.text or "") else "prose", r.lang, r.source)
        tokens = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        leaves[node] += tokens
        longest[node] = max(longest[node], tokens)

    def budgets(path, budget):
        if len(path) == 3:
            return {path: budget}
        sizes = defaultdict(int)
        for node, tokens in leaves.items():
            if node[:len(path)] == path and tokens:
                sizes[node[:len(path) + 1]] += tokens
        weight = lambda node: (DOMAIN_WEIGHTS[node[0]], 1.0, (sizes[node] / sum(sizes.values())) ** 0.7)[len(path)]
        shares = fill({node: (weight(node), 4 * size) for node, size in sizes.items()}, budget)
        return {leaf: b for node, share in shares.items() for leaf, b in budgets(node, share).items()}

    used = defaultdict(int)
    for r in source_mixture(spark, f"{data_root}/{folder}").collect():
        used[r.domain, r.lang, r.source] += r.tokens * r.copies
    want = budgets((), sum(leaves.values()))
    assert all(b - longest[leaf] - 2 <= used[leaf] <= b + 2 for leaf, b in want.items())
