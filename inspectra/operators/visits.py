"""Visits: facts collapsed to one row per permit, date, type and score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATUS_SCORED = "scored"
STATUS_ZERO = "zero"
STATUS_UNSCORED = "unscored"

VISIT_KEYS = ["permit", "inspection_date", "inspection_type", "score"]


def score_status(score_col="score"):
    """``scored`` for a score above 0, ``zero`` for the 0 sentinel, ``unscored`` for NULL."""
    s = F.col(score_col)
    return (F.when(s.isNull(), F.lit(STATUS_UNSCORED)).when(s > 0, F.lit(STATUS_SCORED))
            .when(s == 0, F.lit(STATUS_ZERO)).otherwise(F.lit("negative")))


def inspection_visits_with_order(facts: DataFrame) -> DataFrame:
    """One row per distinct permit, date, type and score (NULLs equal).

    Name and scrape date come from the first fact of the visit in report
    order; ``_ord`` is that fact's order. Visits on one day with different
    scores stay apart; the same score with different codes is one visit.
    ``_ord`` is found by itself: a job that reads no names then needs no join
    of the facts with the establishments.
    """
    first = F.min(F.struct("_ord", "establishment_name", "scrape_date")).alias("_f")
    return (facts.groupBy(*VISIT_KEYS).agg(first, F.min("_ord").alias("_ord"))
            .select(*VISIT_KEYS, score_status().alias("status"),
                    F.col("_f.establishment_name").alias("establishment_name"),
                    F.col("_f.scrape_date").alias("scrape_date"), "_ord"))


def inspection_visits(facts: DataFrame) -> DataFrame:
    return inspection_visits_with_order(facts).drop("_ord")


def scored_visits(visits: DataFrame) -> DataFrame:
    """Visits with a real score (above 0); only these feed score statistics."""
    return visits.filter(F.col("score") > 0)


def score_revisions(lines: DataFrame) -> DataFrame:
    """Scores the department changed after publishing them, from valid raw lines.

    A visit's scores in one scrape are the set of its distinct scores above 0.
    Each scrape is compared with the visit's previous one; a row says what the
    set was before and after.
    """
    visit = ["permit", "inspection_date", "inspection_type"]
    scrapes = (lines.filter((F.col("score") > 0) & F.col("scrape_date").isNotNull())
               .groupBy(*visit, "scrape_date").agg(F.array_sort(F.collect_set("score")).alias("after")))
    earlier = Window.partitionBy(*visit).orderBy("scrape_date")
    return (scrapes.withColumn("previous_scrape", F.lag("scrape_date").over(earlier))
            .withColumn("before", F.lag("after").over(earlier)).filter(F.col("before") != F.col("after"))
            .select(*visit, "scrape_date", "previous_scrape", "before", "after"))
