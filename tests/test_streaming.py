"""Streaming jobs over small landing folders written by the tests: results
must not depend on batch boundaries or on stopping and restarting."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from berthline.sources.tables import SCHEMAS
from berthline.streaming.jobs import lineup_latest_snapshot, ledger_revision_merge, nutrient_rollup, rain_feed_daily
from berthline.plans.series import PORT_RAINFALL_DAILY_SQL
from berthline.streaming import replay
from berthline.streaming.upsert import compact, read_log, read_upserted
from tests.oracle import assert_same, duck

SCHEMA = StructType([f for f in SCHEMAS["ledger_entries"] if f.name != "recorded_at"]
                    + [StructField("last_recorded_at", TimestampNTZType())])


def land(spark, folder, name, rows, table):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "landing"))


def ledger_row(decl, rev, volume, at):
    return (decl, rev, "2026-05-01", "P", "UREA", "I", volume, 0.46, 0.0, 0.0, at)


def test_ledger_merge_keeps_highest_revision_across_restarts(spark, scratch):
    t0 = dt.datetime(2026, 5, 2)
    land(spark, scratch, "f1", [ledger_row(1, 1, "10", t0), ledger_row(2, 2, "20", t0)], "ledger_entries")
    land(spark, scratch, "f2", [ledger_row(1, 2, "11", t0 + dt.timedelta(days=1)),
                                ledger_row(1, 2, "11", t0 + dt.timedelta(days=1))], "ledger_entries")
    args = (os.path.join(scratch, "landing"), os.path.join(scratch, "table"), os.path.join(scratch, "ckpt"))
    first = {r.declaration_id: r for r in ledger_revision_merge(spark, *args).collect()}
    assert first[1].revision == 2 and first[1].volume == "11"
    # a lower revision arriving later, after a restart, never replaces a higher one
    land(spark, scratch, "f3", [ledger_row(2, 1, "99", t0 + dt.timedelta(days=5))], "ledger_entries")
    second = {r.declaration_id: r for r in ledger_revision_merge(spark, *args).collect()}
    assert second[2].revision == 2 and second[2].volume == "20"
    assert second[2].last_recorded_at == t0 + dt.timedelta(days=5)
    assert second[1] == first[1]
    # compaction keeps the result, and later batches still apply
    current = read_upserted(spark, args[1], ["declaration_id"], SCHEMA)
    compact(args[1], current)
    assert {r.declaration_id: r for r in ledger_revision_merge(spark, *args).collect()} == second
    assert read_log(spark, args[1], SCHEMA).count() == 2
    land(spark, scratch, "f4", [ledger_row(1, 3, "12", t0 + dt.timedelta(days=6))], "ledger_entries")
    third = {r.declaration_id: r.volume for r in ledger_revision_merge(spark, *args).collect()}
    assert third == {1: "12", 2: "20"}


def lineup_row(row_id, source, snap, at):
    return (row_id, source, snap, "2026-06-20", "V", "P", "UREA", "100", at)


def test_latest_snapshot_ignores_late_rows_of_older_snapshots(spark, scratch):
    s1, s2 = dt.date(2026, 6, 4), dt.date(2026, 6, 11)
    t = dt.datetime(2026, 6, 12)
    land(spark, scratch, "f1", [lineup_row(1, "A", s1, t), lineup_row(2, "A", s2, t), lineup_row(3, "B", s1, t)],
         "lineup_reports")
    land(spark, scratch, "f2", [lineup_row(4, "A", s1, t), lineup_row(5, "A", s2, t), lineup_row(5, "A", s2, t),
                                lineup_row(6, "B", None, t)], "lineup_reports")
    out = lineup_latest_snapshot(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "t"),
                                 os.path.join(scratch, "c"))
    assert sorted((r.source, r.snapshot_date, r.row_id) for r in out.collect()) == [
        ("A", s2, 2), ("A", s2, 5), ("B", s1, 3)]
    assert read_log(spark, os.path.join(scratch, "t"), out.schema).count() == 3  # older rows are gone


def test_nutrient_rollup_takes_back_what_revisions_replace(spark, scratch):
    t = dt.datetime(2026, 5, 2)
    args = (os.path.join(scratch, "landing"), os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    rows = lambda: {(r.month, r.port, r.product): tuple(r)[3:] for r in nutrient_rollup(spark, *args).collect()}
    land(spark, scratch, "f1", [ledger_row(1, 1, "0.1", t), ledger_row(2, 1, "0.2", t), ledger_row(2, 1, "0.2", t), ledger_row(3, 2, "0", t)], "ledger_entries")
    key = ("2026-05", "P", "UREA")
    volume, mass = 0.3, 0.1 * 0.46 + 0.2 * 0.46
    assert rows() == {key: (3, pytest.approx(volume), pytest.approx(mass), 0.0, 0.0)}
    # another month and product; a revision that cannot be used; late and lower ones
    moved = (1, 3, "2026-06-01", "P", "MOP", "I", "5", 0.0, 0.0, 0.6, t)
    land(spark, scratch, "f2", [moved, ledger_row(1, 2, "7", t)], "ledger_entries")
    land(spark, scratch, "f3", [(2, 2, "n/d", "P", "UREA", "I", "7", 0.46, 0.0, 0.0, t), ledger_row(3, 1, "9", t)], "ledger_entries")
    assert rows() == {("2026-06", "P", "MOP"): (1, 5.0, 0.0, 0.0, 3.0)}  # what is left of May is exactly nothing
    assert rows() == {("2026-06", "P", "MOP"): (1, 5.0, 0.0, 0.0, 3.0)}


def rain_row(rid, status, body, at):
    return (rid, "E1", dt.date(2026, 1, 1), dt.date(2026, 1, 31), status, at, body)


def test_rain_feed_counts_each_reading_once(spark, scratch):
    # made-up feed responses: one failure, one truncated body, then a retry
    body = json.dumps([{"DT_MEDICAO": "2026-01-01", "HR_MEDICAO": "0000", "CHUVA": "1.5"},
                       {"DT_MEDICAO": "2026-01-01", "HR_MEDICAO": "0100", "CHUVA": ""},
                       {"DT_MEDICAO": "2026-01-02", "HR_MEDICAO": "0000", "CHUVA": "2"}])
    t = dt.datetime(2026, 2, 1)
    land(spark, scratch, "f1", [rain_row(1, 500, "", t), rain_row(2, 200, body[:40], t)], "rain_responses")
    args = (os.path.join(scratch, "landing"), os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    assert rain_feed_daily(spark, *args).count() == 0
    land(spark, scratch, "f2", [rain_row(3, 200, body, t + dt.timedelta(hours=1))], "rain_responses")
    rain_feed_daily(spark, *args)
    out = {r.day: (r.rain_mm, r.readings) for r in rain_feed_daily(spark, *args).collect()}
    assert out == {dt.date(2026, 1, 1): (1.5, 2), dt.date(2026, 1, 2): (2.0, 1)}


@pytest.mark.parametrize("job, sql", [
    (replay.replay_ledger_revisions, replay.REPLAY_LEDGER_REVISIONS_SQL),
    (replay.replay_lineup_snapshots, replay.REPLAY_LINEUP_SNAPSHOTS_SQL),
    (replay.replay_rain_feed, PORT_RAINFALL_DAILY_SQL),
    (replay.replay_nutrient_rollup, replay.REPLAY_NUTRIENT_ROLLUP_SQL)])
def test_replayed_tables_match_batch_sql(spark, data_root, job, sql):
    base = os.path.join(data_root, "sf0.01")
    assert_same(job(spark, base), duck(base, sql))
