import random
from itertools import product

from berthline.llm import conversation_repair as cr

# The turns are made up for the test.
TURNS = [
    (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi.", "x"), (1, 2, "assistant", "Hello.", "x"),
    (2, 0, "user", "Hi.", "x"), (2, 0, "user", "Hi.", "x"), (2, 3, "user", "And now", "x"),
    (3, None, None, None, "x"), (4, 7, "assistant", "Yes! \n", "x"), (None, 1, "user", "lost.", "x"),
]
SCHEMA = "conv_id long, turn long, role string, text string, symbol string"


def all_edits(symbols, state=cr.EMPTY):
    """Every way to edit the turns, with up to two inserts at each place."""
    if not symbols:
        yield {cr.EMPTY: (0, ""), cr.ASSISTANT: (0, ""), cr.USER: (2, "I"), cr.SYSTEM: (4, "II")}[state]
        return
    role, must_go, cost = cr.meaning(symbols[0])
    for inserts in range(3):
        ways = [("D", 3, state)]
        if not must_go:
            ways.append(("R", 2 + cost, cr.NEXT[state]))
            if (kept := cr.kept_state(role, state)) is not None:
                ways.append(("K", cost, kept))
        for letter, price, after in ways:
            for rest, audit in all_edits(symbols[1:], after):
                yield 2 * inserts + price + rest, "I" * inserts + letter + audit
        state = cr.NEXT[state]


def test_repairs_are_the_first_of_the_cheapest():
    draw = random.Random(3)
    cases = ["".join(p) for n in range(3) for p in product(cr.SYMBOLS[:9], repeat=n)]
    cases += ["".join(s * draw.randint(1, 3) for s in draw.choices(cr.SYMBOLS, k=2)) for _ in range(60)]
    for symbols in cases:
        cost, edits = cr.repair(symbols)
        audit = "".join(edits).translate(str.maketrans("-ua=UA", "DIIKRR"))
        assert (cost, audit) == min(all_edits(symbols)), symbols


def test_long_runs_equal_single_turns():
    end = cr.END
    for _ in range(1000):
        end = cr.before_run("B", 1, end)
    assert end == cr.before_run("B", 1000, cr.END)
    cost, edits = cr.repair("B" * 5000)
    assert cost == 5000 and "".join(edits).count("A") == 2500


def test_report_and_repaired_turns(spark):
    report, repaired = cr.repair_conversations(spark.createDataFrame(TURNS, SCHEMA))
    assert {tuple(r) for r in report.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 2, 0, 1, 1, 2, 6, "KDR"), (3, 0, 1, 0, 0, 0, 3, "D"), (4, 0, 0, 0, 0, 0, 2, "IK")}
    turns = {}
    for r in sorted(repaired.collect()):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns == {1: [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")], 2: [("user", "Hi."), ("assistant", "And now")],
                     4: [("user", ""), ("assistant", "Yes! \n")]}


def test_conversations_longer_than_a_block(spark):
    rows = [(5, i, "assistant" if i % 2 else "user", f"{i}.", "x") for i in range(2 * cr.BLOCK + 2) if i != 5000]
    report, repaired = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    (r,) = report.collect()
    assert (r.gaps, r.illegal, r.cost, len(r.audit)) == (1, 1, 2, len(rows) + 1)
    assert repaired.count() == len(rows) + 1


def test_empty_table(spark):
    report, repaired = cr.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
