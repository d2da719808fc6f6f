"""Raw landed tables, read with explicit schemas (no inference at scale)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, DT, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                         T.DateType(), T.TimestampNTZType(), T.BinaryType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Agents' vessel schedules, one row per vessel line per published snapshot.
    "lineup_reports": _schema(("row_id", L), ("source", S), ("snapshot_date", DT), ("etb", S),
                              ("vessel", S), ("port", S), ("product", S), ("quantity", S),
                              ("ingested_at", TS)),
    # Official import ledger, one row per declaration revision.
    "ledger_entries": _schema(("declaration_id", L), ("revision", I), ("period", S), ("port", S),
                              ("product", S), ("importer", S), ("volume", S), ("n", D), ("p", D),
                              ("k", D), ("recorded_at", TS)),
    "quote_ticks": _schema(("series", S), ("close", D), ("quoted_at", S)),
    "rate_payloads": _schema(("payload_id", L), ("series_code", S), ("requested_from", DT),
                             ("requested_to", DT), ("status", I), ("fetched_at", TS), ("body", S)),
    "rain_responses": _schema(("response_id", L), ("station", S), ("requested_from", DT),
                              ("requested_to", DT), ("status", I), ("fetched_at", TS), ("body", S)),
    "sheet_cells": _schema(("doc", S), ("sheet", S), ("page", I), ("table_no", I), ("row_no", I),
                           ("cells", T.ArrayType(S, True))),
    "port_pages": _schema(("page_id", L), ("url", S), ("charset", S), ("fetched_at", TS),
                          ("body", B)),
    "climate_lines": _schema(("line_no", I), ("line", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
