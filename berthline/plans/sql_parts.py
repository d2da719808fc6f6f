"""Shared DuckDB common table expressions for the reference SQL of the jobs.

The reference SQL restates each job's rules independently of the Spark plan
(window functions instead of ``max_by``, ``strptime`` instead of Spark date
patterns), so a test comparing the two checks the rules, not one engine.
"""

PLAIN = r"'[+-]?[0-9]+(\.[0-9]+)?'"

# Current ledger: highest revision per declaration, date and volume parsed.
LEDGER = f"""
ledger_rev AS (
  SELECT * FROM ledger_entries
  QUALIFY row_number() OVER (PARTITION BY declaration_id ORDER BY revision DESC) = 1
),
ledger AS (
  SELECT *,
    CAST(COALESCE(try_strptime(trim(period), '%Y-%m-%d'),
                  try_strptime(trim(period), '%Y-%m-%d %H:%M:%S')) AS DATE) AS period_date,
    CASE WHEN regexp_full_match(trim(volume), {PLAIN}) THEN CAST(trim(volume) AS DOUBLE) END AS volume_t
  FROM ledger_rev
),
ledger_v AS (
  SELECT *, COALESCE(volume_t, 0.0) AS vol,
    COALESCE(CASE WHEN regexp_full_match(trim(volume), {PLAIN}) THEN CAST(trim(volume) AS DECIMAL(32,8)) END,
             0) AS vol_dec,
    CAST(date_trunc('month', period_date) AS DATE) AS month
  FROM ledger
)"""

# Line-up: one row per row id, ETB and quantity parsed.
LINEUP = f"""
lineup_d AS (
  SELECT * FROM lineup_reports
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at) = 1
),
lineup AS (
  SELECT *,
    COALESCE(try_strptime(trim(etb), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(etb), '%Y-%m-%d'),
             try_strptime(trim(etb), '%m/%d/%Y'), try_strptime(trim(etb), '%d/%m/%Y')) AS etb_at,
    CASE WHEN regexp_full_match(trim(quantity), {PLAIN}) THEN CAST(trim(quantity) AS DOUBLE) END AS quantity_t
  FROM lineup_d
),
lineup_v AS (
  SELECT *, COALESCE(quantity_t, 0.0) AS qty,
    COALESCE(CASE WHEN regexp_full_match(trim(quantity), {PLAIN}) THEN CAST(trim(quantity) AS DECIMAL(32,8)) END,
             0) AS qty_dec,
    CAST(etb_at AS DATE) AS etb_date,
    CAST(date_trunc('month', etb_at) AS DATE) AS etb_month
  FROM lineup
)"""


def key(col: str) -> str:
    """Trimmed, upper-cased, empty as null."""
    return f"NULLIF(upper(trim({col})), '')"


def r2(expr: str) -> str:
    return f"(CAST(round_even({expr}, 2) AS DOUBLE) + 0.0)"


def r4(expr: str) -> str:
    return f"(round_even(CAST({expr} AS DOUBLE), 4) + 0.0)"
