"""Fetched web pages: link lookup and flat table extraction with native
regular expressions (flat, non-nested tables only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthline.functions import strip_spaces, decode_text, resolve_url, safe_name

# An attribute value may hold anything between its quotes, so tags are read
# quote by quote; ``href`` has to be the whole name of an attribute.
IN_TAG = r"""(?:[^>"']|"[^"]*"|'[^']*')"""
ANCHOR = rf"""(?is)<a(?=\s){IN_TAG}*?\shref\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+){IN_TAG}*>(.*?)</a>"""
QUOTED = r"""(?s)^(["'])(.*)\1$"""
TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"
TAG = r"(?s)<[^>]*>"


def inner_text(c):
    return strip_spaces(F.regexp_replace(c, TAG, ""))


def page_text(pages: DataFrame) -> DataFrame:
    return pages.withColumn("html", decode_text("body", "charset"))


def first_matching_link(pages: DataFrame, targets) -> DataFrame:
    """Per page and target phrase, the first link (document order) whose
    trimmed, upper-cased text contains the phrase, with its absolute URL and a
    safe file name. Links fan out to at most ``len(targets)`` rows each."""
    p = page_text(pages)
    links = p.select("page_id", "url", F.regexp_extract_all("html", F.lit(ANCHOR), 1).alias("hrefs"),
                     F.regexp_extract_all("html", F.lit(ANCHOR), 2).alias("texts"))
    links = links.select("page_id", "url", F.posexplode(F.arrays_zip("hrefs", "texts")).alias("pos", "a"))
    links = links.select("page_id", "url", "pos", F.regexp_replace("a.hrefs", QUOTED, "$2").alias("href"),
                         F.upper(inner_text(F.col("a.texts"))).alias("link_text"))
    tgt = F.array(*[F.lit(t) for t in targets])
    hits = (links.withColumn("target", F.explode(tgt))
            .where(F.col("link_text").contains(F.col("target"))))
    first = hits.groupBy("page_id", "target").agg(
        F.min_by(F.struct("link_text", "href", "url"), "pos").alias("f"))
    return first.select("page_id", "target", F.col("f.link_text").alias("link_text"),
                        resolve_url(F.col("f.url"), F.col("f.href")).alias("url"),
                        safe_name(F.col("f.link_text")).alias("safe_name"))


def html_table_rows(pages: DataFrame, index: int = 2) -> DataFrame:
    """The ``index``-th table (1-based) of each page as ``page_id, row_index,
    column, value``: the first row is the header, columns empty in every data
    row drop, then data rows empty in every kept column drop. Windows are per
    page, and a page is bounded in size."""
    p = page_text(pages)
    tables = p.select("page_id", F.try_element_at(F.regexp_extract_all("html", F.lit(TABLE), 1),
                                                  F.lit(index)).alias("tbl"))
    rows = tables.select("page_id", F.posexplode(F.regexp_extract_all("tbl", F.lit(ROW), 1)).alias("r", "tr"))
    rows = rows.select("page_id", "r", F.transform(F.regexp_extract_all("tr", F.lit(CELL), 1),
                                                   lambda c: F.nullif(inner_text(c), F.lit(""))).alias("cells"))
    header = rows.where(F.col("r") == 0).select("page_id", F.col("cells").alias("_h"))
    data = rows.where(F.col("r") > 0).join(header, "page_id")
    long = data.select("page_id", "r", "cells", F.posexplode("_h").alias("j", "column")).select(
        "page_id", "r", "j", "column", F.get("cells", F.col("j")).alias("value"))
    by_col = Window.partitionBy("page_id", "j")
    long = long.withColumn("_c", F.count("value").over(by_col)).where(F.col("_c") > 0)
    by_row = Window.partitionBy("page_id", "r")
    long = long.withColumn("_c", F.count("value").over(by_row)).where(F.col("_c") > 0).drop("_c")
    kept_rows = long.select("page_id", "r").distinct().withColumn(
        "row_index", F.row_number().over(Window.partitionBy("page_id").orderBy("r")).cast("int"))
    return long.join(kept_rows, ["page_id", "r"]).select("page_id", "row_index", "column", "value")
