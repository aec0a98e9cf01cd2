"""Report discovery jobs over fetched portal pages and the media catalogue.

Each takes a session and a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import links
from ..sources import Tables


def extract_report_links(spark: SparkSession, base: str) -> DataFrame:
    """Every spreadsheet link on every portal page, with its cleaned text."""
    return links.extract_report_links(Tables(spark, base).portal_pages)


def find_report_link(spark: SparkSession, base: str) -> DataFrame:
    """Per portal page, the link to the current inspection-scores report, or ``missing``."""
    return links.find_report_link(Tables(spark, base).portal_pages)


def discover_report_urls(spark: SparkSession, base: str) -> DataFrame:
    """Spreadsheet URLs of the media catalogue that look like inspection data."""
    return links.discover_report_urls(Tables(spark, base).media_urls)


def find_pdf_report(spark: SparkSession, base: str) -> DataFrame:
    """Per portal page, the inspection report in its older PDF form and the name to archive it under."""
    return links.find_pdf_report(Tables(spark, base).portal_pages)
