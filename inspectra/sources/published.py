"""Readers and writers for the text files the pipeline exchanges with other tools.

* Raw report CSVs: every cell read as text, the first twelve columns taken
  by position (their headers vary between sources), lineage attached.
* Published tables (codes, facts, establishments, geocode cache) under
  their published headers, as CSV or Parquet. Reading selects columns by
  header and casts with ``try_cast``, so a bad cell becomes NULL; a column
  missing from an older file is read as NULL. Writing uses the published
  headers and ISO dates.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import file_exists, fresh_folder, newest_folder
from .tables import MissingColumnsError

# Positional columns of a raw report CSV, in order.
RAW_POSITIONAL = ["permit", "establishment_name", "address", "inspection_date", "inspection_type",
                  "food_or_retail", "score", "violations", "scrape_date", "page", "table_no", "source_file"]

# Published header and type of each column, per table kind, in published order.
PUBLISHED = {
    "codes": [("Category", "category", "string"), ("Violation Code", "code", "string"),
              ("Violation Explanation", "explanation", "string")],
    "facts": [("Permit #", "permit", "id"), ("Establishment Name", "establishment_name", "string"),
              ("Address", "address", "string"), ("Date", "inspection_date", "date"),
              ("Inspection Type", "inspection_type", "string"), ("Food or Retail", "food_or_retail", "string"),
              ("Score", "score", "double"), ("Violation Code", "cited_code", "string"),
              ("ScrapeDate", "scrape_date", "date"), ("SourceFile", "source_file", "string"),
              ("Category", "category", "string"), ("Violation Explanation", "explanation", "string")],
    # The open dataset: every cell as text, with the code as printed and as the catalogue has it.
    "dataset": [(header, col, "string") for header, col in [
        ("Permit #", "permit"), ("Establishment Name", "establishment_name"), ("Address", "address"),
        ("Date", "date"), ("Inspection Type", "inspection_type"), ("Food or Retail", "food_or_retail"),
        ("Score", "score"), ("Violations", "violations"), ("ScrapeDate", "scrape_date"), ("Page", "page"),
        ("Table", "table_no"), ("SourceFile", "source_file"), ("Category", "category"),
        ("Violation Code", "violation_code"), ("Violation Explanation", "explanation")]],
    "establishments": [("Permit #", "permit", "id"), ("Establishment Name", "establishment_name", "string"),
                       ("Address", "address", "string"), ("Zip", "zip", "string"),
                       ("Est Type", "est_type", "string"), ("First Seen", "first_seen", "date"),
                       ("Last Seen", "last_seen", "date"), ("Inspections", "inspections", "bigint"),
                       ("lat", "lat", "double"), ("lon", "lon", "double")],
    "cache": [("Permit #", "permit", "id"), ("query", "query", "string"), ("status", "status", "string"),
              ("matched_address", "matched_address", "string"), ("lat", "lat", "double"),
              ("lon", "lon", "double")],
}

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "inferSchema": "false"}


def _header_widths(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Columns named by the first line of each file: one more than its commas outside quotes."""
    starts = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line")).filter("start = 0")
    first = starts.groupBy("path").agg(F.min_by("value", "line").alias("header"))
    bare = F.regexp_replace("header", '"[^"]*"', "")
    return first.select("path", (F.length(bare) - F.length(F.replace(bare, F.lit(","))) + 1).alias("width"))


def read_raw_csv(spark: SparkSession, paths: str | list[str], feed: str) -> DataFrame:
    """Raw report CSVs as raw log rows of ``feed`` (``live`` or ``history``).

    Fails when a file has fewer than twelve columns. ``row_no`` orders the
    rows of a file as they appear in it (an increasing id assigned at the
    scan, before any shuffle).
    """
    narrowest = _header_widths(spark, paths).orderBy("width", "path").first()
    if narrowest and narrowest.width < len(RAW_POSITIONAL):
        raise MissingColumnsError(
            f"expected at least {len(RAW_POSITIONAL)} columns, found {narrowest.width} in {narrowest.path}")
    df = spark.read.options(**CSV_OPTIONS).csv(paths)
    named = df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, RAW_POSITIONAL)],
                      F.col("_metadata.file_path").alias("_path"),
                      F.monotonically_increasing_id().alias("row_no"))
    source = F.coalesce(F.col("source_file"), F.regexp_extract("_path", r"([^/]*)$", 1))
    return named.select(*[c for c in RAW_POSITIONAL if c != "source_file"], source.alias("source_file"),
                        F.lit(feed).alias("feed"), "row_no")


def _sql_type(kind: str) -> str:
    return "string" if kind == "id" else kind


def _typed(c: Column, kind: str) -> Column:
    if kind == "id":  # a spreadsheet may have written 123 as 123.0
        return F.regexp_replace(c, r"^([0-9]+)[.]0+$", "$1")
    if kind == "date":
        return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), c.try_cast("date"))
    if kind == "bigint":
        return c.try_cast("double").try_cast("bigint")
    return c.try_cast(kind)


def read_published(spark: SparkSession, path: str, kind: str, fmt: str = "csv") -> DataFrame:
    """A published table by its headers, typed; absent columns are NULL. An absent path is empty.

    Facts without a date are left out.
    """
    spec = PUBLISHED[kind]
    reader = spark.read.options(**CSV_OPTIONS) if fmt == "csv" else spark.read
    try:
        df = reader.format(fmt).load(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        schema = ", ".join(f"`{col}` {_sql_type(t)}" for _, col, t in spec)
        return spark.createDataFrame([], schema)
    present = set(df.columns)
    cols = []
    for header, col, t in spec:
        src = header if header in present else (col if col in present else None)
        value = _typed(F.col(f"`{src}`").cast("string"), t) if src else F.lit(None).cast(_sql_type(t))
        cols.append(value.alias(col))
    rows = df.select(*cols)
    return rows.filter(F.col("inspection_date").isNotNull()) if kind == "facts" else rows


def write_published(df: DataFrame, path: str, kind: str, fmt: str = "csv") -> None:
    """Write ``df`` to the new path ``path`` under the published headers, dates as ISO text.

    An existing path is an error: nothing a caller names is deleted.
    """
    out = []
    for header, col, t in PUBLISHED[kind]:
        if col not in df.columns:
            continue
        c = F.col(col)
        if t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        out.append(c.alias(header))
    writer = df.select(*out).write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.options(header="true", escape='"', quote='"', emptyValue="",
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    writer.format(fmt).save(path)


def append_raw(rows: DataFrame, path: str) -> None:
    """Add raw log rows of the live feed under ``path``, partitioned by scrape date.

    Rows are only ever appended, so history across reporting periods
    accumulates. A backfill does not append; see ``replace_feed``.
    """
    rows.write.mode("append").partitionBy("scrape_date").parquet(os.path.join(path, "live"))


def replace_feed(rows: DataFrame, path: str, feed: str = "history") -> None:
    """Make ``rows`` (the raw log layout) the whole of a feed of the log under ``path``.

    They go to a new folder, which readers take once it is complete: they see
    the old feed or the new one, never half, and a backfill run twice leaves
    the log as it was after the first run.
    """
    rows.write.mode("errorifexists").parquet(fresh_folder(path, feed))


def read_raw_log(spark: SparkSession, path: str, replaced: tuple[str, ...] = ("history",)) -> DataFrame:
    """The log under ``path``: all appended live rows and the newest complete version of every replaced feed."""
    log = spark.createDataFrame([], schemas.RAW_LOG)
    if newest := [f for f in (newest_folder(spark, path, feed) for feed in replaced) if f]:
        log = spark.read.schema(schemas.RAW_LOG).parquet(*newest)
    if file_exists(spark, os.path.join(path, "live")):
        live = spark.read.schema(schemas.RAW_LOG).parquet(os.path.join(path, "live"))
        log = log.unionByName(live.withColumn("feed", F.lit("live")))
    return log
