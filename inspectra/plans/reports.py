"""Workbook jobs: column resolution, current-report extraction and the history backfill.

Each takes a session and a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.inspection import feed_rank
from ..operators import cleaning, entities, ingest, reports
from ..session import fresh_folder, newest_folder, scratch_dir
from ..sources import Tables, published
from .context import Inspections
from .facts import read_facts, write_facts


def resolve_report_columns(spark: SparkSession, base: str) -> DataFrame:
    """Which header position holds each field, per workbook sheet."""
    return reports.resolve_columns(Tables(spark, base).report_rows)


def extract_current_report(spark: SparkSession, base: str) -> DataFrame:
    """Current-layout workbook rows as raw log rows, addresses carried from prior facts."""
    ctx = Inspections(spark, base)
    prior = entities.latest_attributes(ctx.facts_ord)
    return reports.extract_current(ctx.tables.report_rows, prior)


def backfill_history(spark: SparkSession, base: str) -> DataFrame:
    """Workbooks of every era as one deduplicated, validated visit history."""
    t = Tables(spark, base)
    return reports.backfill_history(t.report_rows, t.violation_codes)


def history_establishments(spark: SparkSession, base: str) -> DataFrame:
    """The establishment dimension from workbook rows of every era.

    Rows are taken after conforming, code validation and the date window but
    before deduplication, so ``row_count`` counts every reported line.
    Address, ZIP and establishment type are each the latest non-blank value
    (by date, then file and row); names are repaired for truncation.
    """
    t = Tables(spark, base)
    rows = reports.history_rows(t.report_rows, t.violation_codes)
    ordered = rows.withColumn("_ord", F.struct("source_file", "row_no", "sheet_name"))
    return entities.build_establishments(ordered, ("address", "zip", "est_type"))


def backfill_rejected_codes(spark: SparkSession, base: str) -> DataFrame:
    """The commonest workbook violation codes missing from the catalogue, and the total of all.

    Counted over every era's rows before date filters and deduplication.
    """
    t = Tables(spark, base)
    return ingest.rank_codes(reports.rejected_history_codes(t.report_rows, t.violation_codes))


def backfill_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows before and after deduplication, unscored rows, permits and dates of a backfill."""
    t = Tables(spark, base)
    return reports.backfill_summary(t.report_rows, t.violation_codes)


def backfill_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated backfill visits per year."""
    t = Tables(spark, base)
    return reports.backfill_by_year(t.report_rows, t.violation_codes)


def report_layouts(spark: SparkSession, base: str) -> DataFrame:
    """Per workbook sheet, the reader that can use it and the fields each reader misses."""
    return reports.layout_report(Tables(spark, base).report_rows)


def republish_history(spark: SparkSession, base: str, out_dir: str | None = None,
                      scrape_date: str = "2026-03-01") -> DataFrame:
    """Run the backfill anew: workbooks of all eras replace the log's history feed, and the facts are published.

    The new feed and the facts are written under ``out_dir`` (a fresh folder
    under the checkpoint folder by default), each as a whole; the live feed is
    read where it is. Returns the written facts.
    """
    t = Tables(spark, base)
    out_dir = out_dir or scratch_dir(spark, "republished")
    published.replace_feed(reports.history_feed(t.report_rows, t.violation_codes, scrape_date), out_dir)
    history = spark.read.parquet(newest_folder(spark, out_dir, "history"))
    live = t.inspection_log.filter(feed_rank("feed") != 1)
    facts_path = fresh_folder(out_dir, "facts")
    write_facts(cleaning.facts_with_order(history.unionByName(live, allowMissingColumns=True), t.violation_codes,
                                          t.establishment_dim), facts_path)
    return read_facts(spark, facts_path)
