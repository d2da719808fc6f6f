"""Build the streaming jobs' tables from tables that have already landed.

The landed files are read as a stream as they are, a bounded number of bytes
at a time, so a job starts with all history and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from berthline.plans.sql_parts import LEDGER
from berthline.session import new_run_dir
from berthline.sources.tables import table_path
from berthline.streaming.jobs import ledger_revision_merge, lineup_latest_snapshot, nutrient_rollup, rain_feed_daily

BATCH_BYTES = 64 << 30


def _replay(job, spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    folder = new_run_dir(spark, f"{table}-replay")
    # as a pattern, since a table may also be a single file
    return job(spark, f"{table_path(base_dir, table)}*", f"{folder}/table", f"{folder}/checkpoint", bytes_per_batch=BATCH_BYTES)


def replay_ledger_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current ledger from all rows as they were published."""
    return _replay(ledger_revision_merge, spark, base_dir, "ledger_entries")


def replay_lineup_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each agent's latest snapshot from all rows as they landed."""
    return _replay(lineup_latest_snapshot, spark, base_dir, "lineup_reports")


def replay_rain_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rainfall from all responses as they were fetched."""
    return _replay(rain_feed_daily, spark, base_dir, "rain_responses")


def replay_nutrient_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imported nutrient mass from all declarations as they were published."""
    return _replay(nutrient_rollup, spark, base_dir, "ledger_entries")


# Reference SQL for the final state of each stream, computed in batch.
REPLAY_LEDGER_REVISIONS_SQL = """
SELECT declaration_id, revision, period, port, product, importer, volume, n, p, k, last_recorded_at
FROM (SELECT *, max(recorded_at) OVER (PARTITION BY declaration_id) AS last_recorded_at FROM ledger_entries)
QUALIFY row_number() OVER (PARTITION BY declaration_id ORDER BY revision DESC) = 1
"""

REPLAY_LINEUP_SNAPSHOTS_SQL = """
WITH r AS (SELECT * FROM lineup_reports WHERE snapshot_date IS NOT NULL),
latest AS (SELECT source, max(snapshot_date) AS snapshot_date FROM r GROUP BY source)
SELECT source, snapshot_date, row_id, etb, vessel, port, product, quantity
FROM r JOIN latest USING (source, snapshot_date)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at) = 1
"""

REPLAY_NUTRIENT_ROLLUP_SQL = f"""WITH {LEDGER},
m AS (SELECT strftime(period_date, '%Y-%m') AS month, port, product, vol_dec, vol * COALESCE(n, 0) AS mass_n, vol * COALESCE(p, 0) AS mass_p,
        vol * COALESCE(k, 0) AS mass_k
      FROM ledger_v WHERE period_date IS NOT NULL AND port IS NOT NULL AND product IS NOT NULL)
SELECT month, port, product, count(*) AS declarations, CAST(sum(vol_dec) AS DOUBLE) AS volume, sum(mass_n) AS mass_n, sum(mass_p) AS mass_p, sum(mass_k) AS mass_k
FROM m GROUP BY month, port, product HAVING sum(vol_dec) <> 0 OR sum(mass_n) <> 0 OR sum(mass_p) <> 0 OR sum(mass_k) <> 0
"""
