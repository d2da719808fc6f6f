"""Schema-level helpers for tables whose columns vary: conforming names,
finding the date column, picking numeric columns, dropping empty columns
and rows, stacking sources with different columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

DATE_CANDIDATES = ("Data", "data", "Date", "DATE")


def rename_by_position(df: DataFrame, names) -> DataFrame:
    """Rename every column by position: names with spaces, dots or accents,
    and names equal but for case, stop being ambiguous."""
    return df.toDF(*names)


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first of columns whose trimmed names repeat (by position)."""
    seen, keep = set(), []
    for i, name in enumerate(df.columns):
        key = name.strip()
        if key not in seen:
            seen.add(key)
            keep.append(i)
    tmp = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return tmp.select(*[F.col(f"_c{i}").alias(df.columns[i].strip()) for i in keep])


def conform_columns(df: DataFrame, mapping: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """Keep and rename the wanted columns that exist (matched on trimmed
    names); return the table and the wanted names that are missing."""
    by_trimmed = {c.strip(): c for c in df.columns}
    present = [(by_trimmed[src], dst) for src, dst in mapping.items() if src in by_trimmed]
    missing = [src for src in mapping if src not in by_trimmed]
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in present]), missing


def detect_date_column(df: DataFrame, candidates=DATE_CANDIDATES) -> str:
    """The first candidate present among the trimmed column names."""
    names = [c.strip() for c in df.columns]
    for cand in candidates:
        if cand in names:
            return df.columns[names.index(cand)]
    raise ValueError(f"no date column among {list(candidates)}")


def select_numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Numeric columns, leaving out ``exclude`` and unnamed columns."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude
            and f.name.strip() and not f.name.startswith("Unnamed")]


def drop_empty(df: DataFrame, subset=None) -> DataFrame:
    """Drop all-null columns (one aggregate finds them), then all-null rows;
    with ``subset``, drop rows where every column of it is null."""
    if subset:
        return df.na.drop(how="all", subset=list(subset))
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[f"_{i}"] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep]).na.drop(how="all")


def drop_null_rows(df: DataFrame, subset=None) -> DataFrame:
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def filter_category(df: DataFrame, col: str, values) -> DataFrame:
    """Match ignoring case, without trimming; null counts as empty."""
    return df.where(F.upper(F.coalesce(F.col(col), F.lit(""))).isin(*[v.upper() for v in values]))


def union_sources(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack tables with different columns, tagging each row with its source;
    a column a table lacks is null."""
    out = None
    for name, df in frames.items():
        df = df.withColumn(tag, F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
