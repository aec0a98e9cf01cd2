"""Audits of the raw log: reject reasons, per-file summaries and code validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import clean_text, codes_lenient, codes_strict, feed_rank, mixed_date
from ..functions.inspection import digits_only
from .cleaning import reject_reason

TOP_REJECTED = 10


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows per reason (header, bad_permit, bad_date, valid), repeats counted."""
    return (raw.select(reject_reason(raw).alias("reason")).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("row_count")))


def ingest_file_summary(raw: DataFrame) -> DataFrame:
    """Per source file: rows, valid rows, date range and distinct permits of valid rows."""
    permit = clean_text("permit")
    date = mixed_date("inspection_date")
    valid = digits_only(permit) & date.isNotNull()
    lines = raw.select("source_file", valid.alias("_valid"),
                       F.when(valid, date).alias("_date"), F.when(valid, permit).alias("_permit"))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if("_valid").alias("valid"),
        F.min("_date").alias("first_date"), F.max("_date").alias("last_date"),
        F.count_distinct("_permit").alias("permits"))


def catalogue_codes(codes: DataFrame):
    """The catalogue's code texts as one array (a scalar subquery, bounded by the catalogue)."""
    return codes.agg(F.collect_set("code")).scalar()


def history_code_tokens(raw: DataFrame) -> DataFrame:
    """Every strict code token of every history row, before any filtering."""
    hist = raw.filter(feed_rank("feed") == 1)
    return hist.select(F.explode(codes_strict("violations")).alias("code"))


def top_rejected_codes(raw: DataFrame, codes: DataFrame, k: int = TOP_REJECTED) -> DataFrame:
    """The ``k`` commonest history codes absent from the catalogue, with the total of all rejects."""
    cat = codes.select(F.col("code").alias("_code"))
    tokens = history_code_tokens(raw)
    rejected = tokens.join(cat, tokens["code"] == cat["_code"], "left_anti")
    return rank_codes(rejected, k)


def rank_codes(tokens: DataFrame, k: int = TOP_REJECTED) -> DataFrame:
    """The ``k`` commonest values of ``code`` (ties by code text) with their count and the total."""
    counts = tokens.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    order = [F.col("n").desc(), F.col("code").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "code", "n", total.cast("long").alias("total"))


def parse_violation_codes(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Each distinct violations cell read leniently and strictly, split into valid and rejected."""
    known = catalogue_codes(codes)
    cells = raw.select("violations").filter(F.col("violations").isNotNull()).distinct()
    parsed = cells.select("violations", codes_lenient("violations").alias("lenient"),
                          codes_strict("violations").alias("strict"), known.alias("_known"))
    return parsed.select(
        "violations", "lenient", "strict",
        F.filter("strict", lambda t: F.array_contains(F.col("_known"), t)).alias("valid"),
        F.filter("strict", lambda t: ~F.array_contains(F.col("_known"), t)).alias("rejected"))
