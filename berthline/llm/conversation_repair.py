"""Repair the structure of damaged conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn. Each turn is reduced to a symbol, its role and fault.
Runs of equal symbols are collapsed: the cheapest way through one turn is a
min-plus matrix between the four states a repaired conversation can be in, and
a run is passed by the matrix's binary powers, which are cached. From the costs
at the end of each run the edits are then unrolled.

Only symbols, one letter per turn, are gathered per conversation. Texts stay in
the turns' table and are joined to their edits by place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.llm.ordering import placed
from berthline.llm.storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns whose symbols or edits share one row.
BLOCK = 4096
ROLES, FAULTS = "sua?", ("none", "truncated", "blank", "duplicate")
#: One letter for each pair of fault and role.
SYMBOLS = "".join(chr(65 + i) for i in range(len(ROLES) * len(FAULTS)))

# States of a repaired conversation: empty, or its last turn's role.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn is put where it belongs.
NEXT = (USER, USER, ASSISTANT, USER)
#: The cost of ending in each state, by inserting what is missing.
END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60
Costs = tuple[int, ...]


def kept_state(role: str, state: int) -> int | None:
    """The state after a turn that keeps its role, if it may stand there."""
    if role == "s" and state == EMPTY:
        return SYSTEM
    return NEXT[state] if role == ("a" if state == USER else "u") else None


def meaning(symbol: str) -> tuple[str, bool, int]:
    """Role, whether the turn has to go, and what keeping it costs."""
    fault, role = divmod(SYMBOLS.index(symbol), len(ROLES))
    return ROLES[role], FAULTS[fault] in ("blank", "duplicate"), TRUNCATED * (FAULTS[fault] == "truncated")


@lru_cache(None)
def passed(symbol: str, doublings: int = 0) -> tuple[Costs, ...]:
    """Least cost from state to state through ``2 ** doublings`` turns."""
    if doublings:
        half = passed(symbol, doublings - 1)
        return tuple(tuple(min(row[k] + half[k][end] for k in range(4)) for end in range(4)) for row in half)
    role, must_go, cost = meaning(symbol)
    table = [[NEVER] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in range(3):
            options = [(state, DELETE)]
            if not must_go:
                options.append((NEXT[state], REROLE + cost))
                if (kept := kept_state(role, state)) is not None:
                    options.append((kept, cost))
            for end, price in options:
                table[start][end] = min(table[start][end], inserted * INSERT + price)
            state = NEXT[state]
    return tuple(map(tuple, table))


def before_run(symbol: str, length: int, after: Costs) -> Costs:
    """Least cost to the end from each state before a run of equal symbols."""
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            after = tuple(min(map(sum, zip(row, after))) for row in passed(symbol, bit))
    return after


def edit_turn(symbol: str, state: int, after: Costs) -> tuple[str, int]:
    """The edits at one turn and the state after it: ``u`` or ``a`` inserts a
    turn, ``=`` keeps this one, ``U`` or ``A`` changes its role, ``-`` deletes
    it. Of equal costs the first of delete, insert, keep, change is taken."""
    role, must_go, cost = meaning(symbol)
    left, edits = before_run(symbol, 1, after), ""
    while True:
        if DELETE + after[state] == left[state]:
            return edits + "-", state
        if INSERT + left[NEXT[state]] == left[state]:
            edits, state = edits + "?ua"[NEXT[state] - 1], NEXT[state]
            continue
        kept = kept_state(role, state)
        if kept is not None and cost + after[kept] == left[state]:
            return edits + "=", kept
        return edits + "?UA"[NEXT[state] - 1], NEXT[state]


def edit_run(symbol: str, length: int, state: int, after: Costs) -> Iterator[tuple[str, int]]:
    """The edits of a run, by halves, with the state after each turn."""
    if length == 1:
        yield edit_turn(symbol, state, after)
        return
    for part, rest in ((length // 2, length - length // 2), (length - length // 2, 0)):
        for edits, state in edit_run(symbol, part, state, before_run(symbol, rest, after)):
            yield edits, state


def repair(symbols: str) -> tuple[int, Iterator[str]]:
    """The least cost and the edits per turn; what is inserted after the last
    turn comes as one more item."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    costs = [END]
    for symbol, length in reversed(runs):
        costs.append(before_run(symbol, length, costs[-1]))

    def unrolled() -> Iterator[str]:
        state = EMPTY
        for (symbol, length), after in zip(runs, reversed(costs[:-1])):
            for edits, state in edit_run(symbol, length, state, after):
                yield edits
        if END[state]:
            yield "ua" if state == SYSTEM else "a"
    return costs[-1][EMPTY], unrolled()


@lru_cache(10_000)
def repair_short(symbols: str) -> tuple[int, list[str]]:
    cost, edits = repair(symbols)
    return cost, list(edits)


def illegal_pairs(symbols: str) -> int:
    """Neighbouring turns that are not system-user, user-assistant or assistant-user."""
    roles = symbols.translate({ord(s): ROLES[i % len(ROLES)] for i, s in enumerate(SYMBOLS)})
    return len(roles) - 1 - sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def repaired_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def made(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string())]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                          names=["conv_id", "block", "illegal", "cost", "edits"])
    for batch in batches:
        rows = []
        for conv_id, symbols in zip(batch.column("conv_id").to_pylist(), batch.column("symbols").to_pylist()):
            cost, edits = repair_short(symbols) if len(symbols) <= 64 else repair(symbols)
            illegal, block, held = illegal_pairs(symbols), 0, []
            for edit in edits:
                if len(held) == BLOCK:
                    yield made([(conv_id, block, illegal, cost, held)])
                    illegal, cost, block, held = 0, 0, block + 1, []
                held.append(edit)
            rows.append((conv_id, block, illegal, cost, held))
        yield made(rows)


def with_symbols(turns: DataFrame) -> DataFrame:
    """Turns in order (``place``) with role, text, ``fault`` and ``symbol``."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256))
    rows = placed(rows, "conv_id", ["turn", "role", "text"], ["turn", "role", "text", "digest"])
    said = rows.groupBy("conv_id", "digest").agg(F.min("place").alias("first_place"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.col("place") > F.col("first_place"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated").otherwise("none"))
    rows = rows.join(said, ["conv_id", "digest"]).select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))
    at = lambda names, value: F.array_position(F.array(*[F.lit(n) for n in names]), value)
    role = F.when(F.substring("role", 1, 1).isin(*ROLES[:3]), F.substring("role", 1, 1)).otherwise(ROLES[3])
    symbol = F.char((64 + (at(FAULTS, F.col("fault")) - 1) * len(ROLES) + at(ROLES, role)).cast("int"))
    return stored(rows.withColumn("symbol", symbol), "turn-symbols")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and its repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A turn's fault is
    the first that holds of ``blank`` (only white space), ``duplicate`` (role
    and text were said before in the conversation) and ``truncated`` (no ``.``,
    ``!`` or ``?`` at the end). Blank and duplicate turns are deleted (cost 3);
    others may also be kept (0) or become a user or assistant turn (2), plus 1
    if truncated. Empty user and assistant turns may be inserted (2). The
    cheapest edits are made that leave a sound conversation; of equal ones,
    those whose ``audit`` (D, I, K and R in order) comes first.

    The first table has one row per conversation: ``gaps`` (numbers missing
    between its first and last turn), the turns of each fault, ``illegal``
    neighbours, ``cost`` and ``audit``. The second has ``conv_id``, ``place``,
    ``part`` (0 for inserted turns, 1 for the turn itself), ``role``, ``text``.

    Turns follow their number, null first, then role and text. Null roles and
    texts count as one space. A role counts by its first letter. Rows without
    ``conv_id`` and other columns are ignored; empty tables give empty results.
    """
    rows = with_symbols(turns)
    in_order = lambda key, value: F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda r: r[value]), "").alias(value)
    symbols = (rows.groupBy("conv_id", F.expr(f"(place - 1) div {BLOCK}").alias("block")).agg(in_order("place", "symbol"))
               .groupBy("conv_id").agg(in_order("block", "symbol")).withColumnRenamed("symbol", "symbols"))
    edits = stored(symbols.mapInArrow(repaired_blocks, "conv_id long, block long, illegal long, cost long, edits array<string>"), "edits")

    letters = F.translate(F.array_join("edits", ""), "-ua=UA", "DIIKRR")
    audits = (edits.withColumn("audit", letters).groupBy("conv_id")
              .agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), in_order("block", "audit")))
    faults = [F.sum((F.col("fault") == f).cast("long")).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    report = rows.groupBy("conv_id").agg(gaps, *faults).join(audits, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    changes = edits.select("conv_id", "block", F.posexplode("edits").alias("at", "edit")).select(
        "conv_id", (F.col("block") * BLOCK + F.col("at") + 1).alias("place"), "edit")
    role_of = lambda letter: F.when(F.lower(letter) == "u", "user").otherwise("assistant")
    own = F.substring("edit", -1, 1)
    inserted = F.transform(F.split(F.regexp_replace("edit", "[-=UA]", ""), ""), lambda c: F.struct(
        F.lit(0).alias("part"), role_of(c).alias("role"), F.lit("").alias("text")))
    stays = F.array(F.struct(F.lit(1).alias("part"), F.when(own == "=", F.col("role")).otherwise(role_of(own)).alias("role"), "text"))
    none = F.array().cast("array<struct<part:int,role:string,text:string>>")
    result = F.concat(F.when(F.col("edit").rlike("[ua]"), inserted).otherwise(none), F.when(own.isin("=", "U", "A"), stays).otherwise(none))
    repaired = (changes.join(rows.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
                .select("conv_id", "place", F.explode(result).alias("r")).select("conv_id", "place", "r.*"))
    return report, repaired
