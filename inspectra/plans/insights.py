"""Jobs producing the published insights. Each takes a session and a data folder.

Jobs that read the facts more than once (as visits and as citations, say)
ask for them materialised, so the cleaning and its shuffle of the raw log
run once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, histories, insights, publish, scoring
from ..session import scratch_dir
from ..sources import Tables
from . import site
from .context import Inspections


def headline_counts(spark: SparkSession, base: str) -> DataFrame:
    """Visits, scored visits, permits, matched citations and date range."""
    ctx = Inspections(spark, base, materialise=True)
    return insights.headline_counts(ctx.visits, ctx.facts)


def yearly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per-year count, quartiles and mean of real scores."""
    return insights.yearly_trend(Inspections(spark, base).scored)


def approx_yearly_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per-year score quartiles from a sketch, for very large histories."""
    return insights.approx_yearly_quantiles(Inspections(spark, base).scored)


def score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Real scores over nine fixed bands."""
    return insights.score_distribution(Inspections(spark, base).scored)


def zip_stats(spark: SparkSession, base: str) -> DataFrame:
    """Score statistics per dimension ZIP with many scored visits."""
    ctx = Inspections(spark, base)
    return insights.zip_stats(ctx.scored, ctx.establishments)


def top_violations(spark: SparkSession, base: str) -> DataFrame:
    """The most cited catalogue codes."""
    return insights.top_violations(Inspections(spark, base).facts)


def establishment_profiles(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Published profile per scored establishment, exported with the as-of date and half-life.

    The profiles are written as compact JSON records with a header record
    holding the as-of date and the half-life in years (two), under
    ``out_dir`` (a fresh folder under the checkpoint folder by default).
    Returns the profiles.
    """
    ctx = Inspections(spark, base, materialise=True)
    records = publish.profile_records(ctx.rollup, ctx.establishments, ctx.visits, ctx.half_life_days)
    site.write_site_json(records, out_dir or scratch_dir(spark, "profiles"), "profiles")
    return scoring.establishment_profiles(ctx.rollup, ctx.establishments)


def coverage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Unscored and zero visits, dimension completeness, geocoded profiles."""
    ctx = Inspections(spark, base, materialise=True)
    profiles = scoring.establishment_profiles(ctx.rollup, ctx.establishments)
    return insights.coverage_counts(ctx.visits, ctx.establishments, profiles)


def code_map(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue keyed by integer-normalised code."""
    return insights.code_map(Inspections(spark, base).codes)


def scores_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Real scores per year and inspection type."""
    return insights.scores_by_type(Inspections(spark, base).scored)


def seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Visits and citations by calendar month."""
    ctx = Inspections(spark, base, materialise=True)
    return insights.seasonality(ctx.visits, ctx.facts)


def visit_histories(spark: SparkSession, base: str) -> DataFrame:
    """Every visit, numbered per permit, with the codes cited that day and type."""
    ctx = Inspections(spark, base, materialise=True, names=False)
    return histories.visit_histories(ctx.visits_ord, ctx.facts)


def followup_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Whether the follow-up of each regular inspection found its violations corrected."""
    return histories.followup_outcomes(visit_histories(spark, base))


def visit_detail(spark: SparkSession, base: str) -> DataFrame:
    """Readable visits newest first with decoded violations and a band."""
    ctx = Inspections(spark, base, materialise=True, names=False)
    return histories.visit_detail(histories.visit_histories(ctx.visits_ord, ctx.facts, kept=("newest",)), ctx.codes)


def coverage_gaps(spark: SparkSession, base: str, min_days: int = 7) -> DataFrame:
    """Periods that no published report covers."""
    return insights.coverage_gaps(Inspections(spark, base).facts, min_days)


def violation_points(spark: SparkSession, base: str) -> DataFrame:
    """The points that each violation code costs, per citation and in total."""
    t = Tables(spark, base)
    return insights.violation_points(cleaning.valid_lines(t.inspection_log), t.violation_codes)
