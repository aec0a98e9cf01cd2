"""Jobs over the raw log and the facts table. Each takes a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import cleaning, entities, ingest, insights, publish, visits
from ..session import fresh_folder, scratch_dir
from ..sources import Tables, published
from .context import Inspections


def raw_to_facts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw log into the published facts and write them.

    Valid raw lines become one row per cited code, deduplicated, with
    canonical names and code text. The facts (by inspection year) and the
    rejected lines (with their reason) are written into new folders under
    ``out_dir`` (a fresh folder under the checkpoint folder by default);
    earlier runs' folders are kept. The written facts are returned.
    """
    return build_facts(spark, base, out_dir or scratch_dir(spark, "facts"))


def build_facts(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the facts (partitioned by inspection year) and the rejected lines (by reason).

    Each run writes new folders ``facts-<time>-<id>`` and ``rejects-<time>-<id>``
    under ``out_dir`` and never removes earlier ones; the newest complete
    folder is the current table (``newest_folder``). The result depends only
    on the input, so running the job again on the same input publishes the
    same tables. Returns the written facts, read back.
    """
    ctx = Inspections(spark, base)
    facts_path = fresh_folder(out_dir, "facts")
    rejects_path = fresh_folder(out_dir, "rejects")
    write_facts(cleaning.facts_with_order(ctx.raw, ctx.codes, ctx.establishments), facts_path)
    (cleaning.rejected_lines(ctx.raw).write.mode("errorifexists").partitionBy("reason").parquet(rejects_path))
    return read_facts(spark, facts_path)


def write_facts(facts: DataFrame, path: str) -> None:
    """Write facts with their report order ``_ord`` to a new folder, partitioned by inspection year."""
    (facts.withColumn("year", F.year("inspection_date"))
     .write.mode("errorifexists").partitionBy("year").parquet(path))


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Facts written by ``write_facts``."""
    stored = T.StructType(schemas.FACTS.fields + [T.StructField("year", T.IntegerType())])
    return spark.read.schema(stored).parquet(path).select(*schemas.FACT_COLUMNS)


def publish_dataset_csv(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Publish the facts as the open dataset, CSV files under its published headers, and read them back.

    Each run writes a new ``dataset-<time>-<id>`` folder under ``out_dir`` (a
    fresh folder under the checkpoint folder by default). The newest complete one
    is the dataset, so a run replaces it as a whole. Dates are ISO text; NULL and
    empty text are empty fields.
    """
    ctx = Inspections(spark, base)
    facts = cleaning.facts_with_order(ctx.raw, ctx.codes, ctx.establishments, kept=("page", "table_no"))
    path = fresh_folder(out_dir or scratch_dir(spark, "dataset"), "dataset")
    published.write_published(publish.open_dataset(facts), path, "dataset")
    return published.read_published(spark, path, "dataset")


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows per cleaning outcome: header, bad_permit, bad_date or valid."""
    return ingest.rejected_rows(Tables(spark, base).inspection_log)


def ingest_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per source file: rows, valid rows, covered dates and permits."""
    return ingest.ingest_file_summary(Tables(spark, base).inspection_log)


def top_rejected_codes(spark: SparkSession, base: str) -> DataFrame:
    """The commonest history codes that are not in the catalogue."""
    t = Tables(spark, base)
    return ingest.top_rejected_codes(t.inspection_log, t.violation_codes)


def parse_violation_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct violations cell parsed leniently and strictly."""
    t = Tables(spark, base)
    return ingest.parse_violation_codes(t.inspection_log, t.violation_codes)


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, permits, date range and scrape dates of the facts."""
    return insights.dataset_summary(Inspections(spark, base).facts)


def multi_scrape_permits(spark: SparkSession, base: str) -> DataFrame:
    """Permits that appear in more than one scrape."""
    return insights.multi_scrape_permits(Inspections(spark, base).facts)


def disappeared_permits(spark: SparkSession, base: str, cutoff: str = "2025-06-01") -> DataFrame:
    """Permits scraped before the cutoff and never since."""
    return insights.disappeared_permits(Inspections(spark, base).facts, cutoff)


def score_history(spark: SparkSession, base: str, permit: str = "9000001") -> DataFrame:
    """Scores of one permit over time, with the scrape that reported each."""
    return insights.score_history(Inspections(spark, base).facts, permit)


def score_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Visits whose published score differs from one scrape to the next."""
    return visits.score_revisions(cleaning.valid_lines(Tables(spark, base).inspection_log))


def latest_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Each permit's address and food-or-retail flag from its latest fact row."""
    return entities.latest_attributes(Inspections(spark, base).facts_ord)


def repeat_offenders(spark: SparkSession, base: str) -> DataFrame:
    """Permit and code pairs cited on more than one date."""
    return insights.repeat_offenders(Inspections(spark, base).facts)


def approx_permits_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct permits per year."""
    return insights.approx_permits_by_year(Inspections(spark, base).facts)


def best_names(spark: SparkSession, base: str) -> DataFrame:
    """Repaired (untruncated) establishment names from the history feed."""
    return entities.best_names(entities.history_rows(Tables(spark, base).inspection_log))


def establishment_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The establishment dimension derived from history rows (not written)."""
    return entities.build_establishments(entities.history_rows(Tables(spark, base).inspection_log))


def build_establishments(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Build the establishment dimension, write it, and return it read back.

    Each run writes a new ``establishments-<time>-<id>`` folder under
    ``out_path`` (a fresh folder under the checkpoint folder by default);
    the newest complete one replaces the previous dimension for readers
    (``newest_folder``), and nothing is deleted.
    """
    path = fresh_folder(out_path or scratch_dir(spark, "establishments"), "establishments")
    establishment_dimension(spark, base).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
