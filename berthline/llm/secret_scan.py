"""Secrets in text, found through a trigram inverted index.

From each rule's regular expression a Boolean query is derived: the trigrams
that any match must hold. An index of those trigrams gives, per trigram, the
documents that hold it; counting a document's postings intersects them. Only
the documents left for a rule are searched with its expression. A rule
without mandatory trigrams, such as one for long hexadecimal runs, searches
every document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.storage import stored
from berthline.sources.tables import read_table

EXPANSIONS = 64
CHUNK = 256


class Rule(NamedTuple):
    """A kind of secret: its expression, valid alike in Java and Python, and
    the least length of one of its groups."""
    kind: str
    regex: str
    group: int = 0
    least: int = 1


ASSIGNED_NAMES = "password|passwd|secret|token|api_?key"
RULES = (
    Rule("assign", rf"""((?i:{ASSIGNED_NAMES}))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Counted in the expression: a plain "+" would match every single letter a to f.
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")


def required_strings(regex: str) -> list[set[str]]:
    """Sets of lower-case strings; any match holds one string of each set."""
    clauses: list[set[str]] = []

    def need(strings: set[str]) -> None:
        """One of ``strings`` must occur; those that hold another add nothing."""
        if min(map(len, strings)) >= 3:
            clauses.append({s for s in strings if not any(t in s for t in strings - {s})})

    def walk(items) -> set[str] | None:
        """The strings that ``items`` can match if they are few, else None;
        what must occur is then added to ``clauses``."""
        exact, whole = {""}, True

        def close() -> None:
            nonlocal exact, whole
            need(exact)
            exact, whole = {""}, False

        for kind, value in items:
            options = None
            if kind is op.LITERAL:
                options = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                options = {chr(c).lower() for _, c in value}
            elif kind is op.SUBPATTERN:
                options = walk(value[3])
            elif kind is op.BRANCH:
                before = len(clauses)
                found = [walk(branch) for branch in value[1]]
                del clauses[before:]  # what one branch needs is not needed by all
                options = set().union(*found) if None not in found else None
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                before = len(clauses)
                inner = walk(value[2])
                del clauses[before:]
                options = inner | {""} if inner is not None else None
            if options is None or len(exact) * len(options) > EXPANSIONS:
                close()
                exact = options if options is not None else {""}
            else:
                exact = {a + b for a, b in product(exact, options)}
        if not whole:
            close()
        return exact if whole else None

    rest = walk(_parser.parse(regex))
    if rest is not None:
        need(rest)
    return clauses


def trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def posting_lists(documents: DataFrame, wanted: set[str]) -> DataFrame:
    """The inverted index: one row per ``trigram`` and ``doc_id`` holding it."""
    terms = F.array(*[F.lit(t) for t in sorted(wanted)])
    held = _let(F.lower("text"), lambda low: F.filter(terms, lambda t: F.contains(low, t)))
    return documents.select("doc_id", F.explode(held).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per ``doc_id``, a Boolean column for every rule with mandatory trigrams:
    whether the document can hold a match."""
    queries = {r.kind: required_strings(r.regex) for r in rules}
    strings = sorted({s for clauses in queries.values() for clause in clauses for s in clause})
    held = {s: F.count_if(F.col("trigram").isin(*trigrams(s))) >= len(trigrams(s)) for s in strings}
    tests = [reduce(Column.__and__, [reduce(Column.__or__, [held[s] for s in sorted(clause)]) for clause in clauses])
             .alias(kind) for kind, clauses in queries.items() if clauses]
    postings = posting_lists(documents, set().union(*map(trigrams, strings)))
    found = postings.groupBy("doc_id").agg(*tests)
    return found.where(reduce(Column.__or__, [F.col(c) for c in found.columns[1:]]))


def match_spans(text: Column, rule: Rule, place: int) -> Column:
    """Leftmost matches that do not overlap, as (start, place, end, kind) in
    code points. The text between matches gives their offsets; running sums
    are taken within chunks so that many matches stay cheap."""
    kind = F.lit(rule.kind)
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, x: a + x)

    def spans(found: Column) -> Column:
        gaps = F.transform(F.split(text, F.lit(rule.regex), -1), lambda x: F.length(x))
        steps = lambda gap: F.transform(found, lambda m, i: F.get(gap, i) + F.length(m))
        chunks = lambda step: F.transform(F.sequence(F.lit(0), F.floor((F.size(step) - 1) / CHUNK).cast("int")),
                                          lambda c: total(F.slice(step, c * CHUNK + 1, F.lit(CHUNK))))

        def located(gap: Column, step: Column, chunk: Column) -> Column:
            def at(m: Column, i: Column) -> Column:
                c = F.floor(i / CHUNK).cast("int")
                start = total(F.slice(chunk, F.lit(1), c)) + total(F.slice(step, c * CHUNK + 1, i % CHUNK)) + F.get(gap, i)
                return _let(start, lambda s: F.struct(s.alias("start"), F.lit(place).alias("place"),
                                                      (s + F.length(m)).alias("end"), kind.alias("kind")))
            return F.transform(found, at)

        return _let(gaps, lambda gap: _let(steps(gap), lambda step: _let(chunks(step), lambda c: located(gap, step, c))))

    every = F.regexp_extract_all(text, F.lit(rule.regex), F.lit(0))
    if rule.least == 1:
        return _let(every, lambda found: F.when(F.size(found) > 0, spans(found)).otherwise(none))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(rule.regex), F.lit(rule.group)), lambda x: F.length(x))
    long_enough = lambda found: _let(sizes, lambda size: F.filter(
        spans(found), lambda _, i: F.get(size, i) >= rule.least))
    return _let(every, lambda found: F.when(F.size(found) > 0, long_enough(found)).otherwise(none))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of (start,
    place of the rule, end, kind) in order of start, then of the rules.

    Offsets count code points, the end excluded. Matches of one rule do not
    overlap; those of different rules may. A null text counts as empty. Rows
    that repeat an id are searched on their own. Other columns are ignored.
    An empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    possible = stored(candidates(texts, rules), "secret-candidates")
    indexed = set(possible.columns)
    joined = texts.alias("d").join(possible.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")), "left")
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    found = [F.when(F.col(f"c.{r.kind}"), match_spans(F.col("d.text"), r, i)).otherwise(none)
             if r.kind in indexed else match_spans(F.col("d.text"), r, i) for i, r in enumerate(rules)]
    return joined.select("d.doc_id", F.array_sort(F.concat(*found)).alias("secrets"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the number of secrets of the basic kinds, a digest of
    their places, and the places of all secrets."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
