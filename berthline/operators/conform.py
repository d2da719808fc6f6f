"""Conformed views of the raw ledger and line-ups.

Every report starts from the same two views, so parsing rules live here once:

* the *current ledger*: the highest revision of each declaration, with its
  date and volume parsed;
* the *line-up*: one row per landed row id, with ETB and quantity parsed.

Both are partial-aggregate-then-shuffle plans keyed by the row identity, so
no key can pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.functions import (
    EXACT, clean_key, exact_decimal, month_start, parse_iso_date, parse_mixed_datetime, plain_decimal,
    trim_or_null,
)

LEDGER_COLUMNS = ["declaration_id", "revision", "period", "port", "product", "importer",
                  "volume", "n", "p", "k", "recorded_at"]
# Columns every report needs. Jobs name the others they use: selecting columns
# before the revision step lets the scan skip the rest, which a struct inside
# ``max_by`` would otherwise keep.
LEDGER_BASE = ["declaration_id", "revision", "period", "product", "volume"]
LINEUP_COLUMNS = ["row_id", "source", "snapshot_date", "etb", "vessel", "port", "product",
                  "quantity", "ingested_at"]


def latest_revision(ledger: DataFrame, columns=None, key: str = "declaration_id",
                    order: str = "revision") -> DataFrame:
    """One row per declaration: the columns of its highest revision.

    Rows are hash-partitioned by declaration first, so the ``max_by`` runs
    after the one shuffle it needs, in parallel, whatever the file layout
    (a map-side combine would only sort rows that are almost all distinct).
    Exact duplicates are copies, so which copy wins does not matter."""
    columns = [c for c in (columns or ledger.columns) if c != key]
    return (ledger.repartition(key).groupBy(key)
            .agg(F.max_by(F.struct(*columns), F.col(order)).alias("_r"))
            .select(key, "_r.*"))


def parse_ledger(current: DataFrame) -> DataFrame:
    """Add ``period_date`` (DATE or null), ``volume_t`` (plain decimal or null),
    ``volume`` (``volume_t``, junk as 0) and its exact twin ``volume_dec`` for
    sums that are rounded."""
    return (current
            .withColumn("period_date", parse_iso_date("period"))
            .withColumn("volume_t", plain_decimal("volume"))
            .withColumn("volume_raw", F.col("volume"))
            .withColumn("volume", F.coalesce(F.col("volume_t"), F.lit(0.0)))
            .withColumn("volume_dec", F.coalesce(exact_decimal("volume_raw"), F.lit(0).cast(EXACT))))


def current_ledger(raw: DataFrame, extra=()) -> DataFrame:
    """The parsed current ledger over the base columns and ``extra`` ones (all
    columns when None)."""
    if extra is not None:
        raw = raw.select(*dict.fromkeys([*LEDGER_BASE, *extra]))
    return parse_ledger(latest_revision(raw))


def dated_ledger(raw: DataFrame, key_columns=("port", "product"), extra=()) -> DataFrame:
    """Current ledger rows with a parsed date, dimension keys trimmed and
    upper-cased, and rows with an empty key dropped."""
    led = current_ledger(raw, [*key_columns, *extra]).where(F.col("period_date").isNotNull())
    for c in key_columns:
        led = led.withColumn(c, clean_key(c)).where(F.col(c).isNotNull())
    return led.withColumn("month", month_start("period_date"))


def distinct_rows(lineup: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per landed row id; re-sent copies are identical. The rows are
    hash-partitioned by id first, so the dedupe and all parsing after it run
    in parallel after that single shuffle."""
    return lineup.repartition(key).dropDuplicates([key])


def parse_lineup(lineup: DataFrame) -> DataFrame:
    """Add ``etb_at`` (TIMESTAMP_NTZ or null), ``etb_date``, ``etb_month``,
    ``quantity_t`` (plain decimal or null) and ``qty`` (junk as 0)."""
    return (lineup
            .withColumn("etb_at", parse_mixed_datetime("etb"))
            .withColumn("etb_date", F.to_date("etb_at"))
            .withColumn("etb_month", month_start("etb_at"))
            .withColumn("quantity_t", plain_decimal("quantity"))
            .withColumn("qty", F.coalesce(F.col("quantity_t"), F.lit(0.0)))
            .withColumn("qty_dec", F.coalesce(exact_decimal("quantity"), F.lit(0).cast(EXACT))))


def lineup_view(raw: DataFrame) -> DataFrame:
    """Distinct, parsed line-up rows."""
    return parse_lineup(distinct_rows(raw))


def normalise_dimensions(df: DataFrame, columns=("port", "product")) -> DataFrame:
    """Trim and upper-case dimension columns; empty text becomes null."""
    for c in columns:
        df = df.withColumn(c, clean_key(c))
    return df


