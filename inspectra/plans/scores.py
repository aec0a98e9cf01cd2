"""Jobs over visits and score rollups. Each takes a session and a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecasts, scoring
from .context import Inspections


def inspection_visits(spark: SparkSession, base: str) -> DataFrame:
    """One row per visit, labelled scored, zero or unscored."""
    return Inspections(spark, base).visits


def score_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per scored establishment: count, mean, worst, dates, latest and weighted score."""
    return Inspections(spark, base).rollup


def eligible_permits(spark: SparkSession, base: str) -> DataFrame:
    """Establishments with enough recent scored history to rank, with their gap."""
    return Inspections(spark, base).eligible


def reputation_gap(spark: SparkSession, base: str) -> DataFrame:
    """Clean now, worse history: the largest latest-minus-weighted gaps."""
    return Inspections(spark, base).reputation_gap


def persistently_low(spark: SparkSession, base: str) -> DataFrame:
    """The eligible establishments with the lowest weighted scores."""
    ctx = Inspections(spark, base)
    return scoring.persistently_low(ctx.eligible, ctx.establishments)


def gap_table(spark: SparkSession, base: str) -> DataFrame:
    """Scatter points of every eligible establishment, reputation-gap members flagged."""
    ctx = Inspections(spark, base, materialise=True)
    return scoring.gap_table(ctx.eligible, ctx.reputation_gap)


def reputation_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The reputation gap as known at each year's end, beside the scores of the following year."""
    return scoring.reputation_backtest(Inspections(spark, base).visits_ord)


def forecast_scores(spark: SparkSession, base: str, cutoff: str = forecasts.CUTOFF) -> DataFrame:
    """Every establishment's next score as forecast from visits before a day, beside its scores since."""
    return forecasts.forecast_scores(Inspections(spark, base).scored, cutoff)
