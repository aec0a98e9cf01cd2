"""Per-establishment score statistics, eligibility and rankings.

The time-weighted score discounts each scored visit by its age:
``w = 0.5 ** (age_days / half_life_days)`` with age measured from an as-of
date, and ``weighted = sum(w * score) / sum(w)``. All aggregates here are
algebraic (count, sum, min, max, max_by), so Spark combines them map-side and
a permit with very many visits never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .visits import scored_visits

HALF_LIFE_DAYS = 730
MIN_VISITS = 10
RECENT_SINCE = "2025-01-01"
TOP_K = 12

ROLLUP_COLUMNS = ["permit", "n", "mean", "worst", "first_date", "last_date", "latest", "weighted"]
RANKED_COLUMNS = ["rank", "permit", "establishment_name", "n", "latest", "weighted", "mean", "gap"]


def as_of_date(visits: DataFrame) -> Column:
    """The latest inspection date of all visits, scored or not, as a scalar subquery.

    Spark evaluates it once and feeds the value to every task; no join needed.
    """
    return visits.agg(F.max("inspection_date")).scalar()


def score_rollup(visits: DataFrame, half_life_days: float = HALF_LIFE_DAYS,
                 as_of: Column | None = None) -> DataFrame:
    """Per permit with a scored visit: n, mean, worst, first/last date, latest, weighted.

    ``visits`` must carry ``_ord`` (report order) to break same-day ties for
    the latest score: the visit later in report order wins. ``as_of``
    defaults to the latest date over all ``visits``.
    """
    as_of = as_of if as_of is not None else as_of_date(visits)
    scored = scored_visits(visits)
    age = F.datediff(as_of, F.col("inspection_date")).cast("double")
    w = F.pow(F.lit(0.5), age / F.lit(float(half_life_days)))
    return (scored.groupBy("permit").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean"),
        F.min("score").alias("worst"),
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
        F.max_by("score", F.struct("inspection_date", "_ord")).alias("latest"),
        F.try_divide(F.sum(w * F.col("score")), F.sum(w)).alias("weighted"),
    ).select(*ROLLUP_COLUMNS))


# Reference date of the additive weights: weights are 2 ** (days since it /
# half-life), so sums from different years add up. The ratio of sums does not
# depend on the reference date (it scales every weight of a permit alike).
WEIGHT_EPOCH = "2000-01-01"

PARTIAL_COLUMNS = ["permit", "year", "n", "sum_score", "worst", "first_date", "last_date", "latest_key",
                   "sum_w", "sum_ws"]


def yearly_partials(visits: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Additive score statistics per permit and inspection year, from visits with ``_ord``.

    Visits never span years (the date is part of a visit), so a year's
    partials depend on that year's visits only.
    """
    days = F.datediff(F.col("inspection_date"), F.lit(WEIGHT_EPOCH).cast("date")).cast("double")
    w = F.pow(F.lit(2.0), days / F.lit(float(half_life_days)))
    return scored_visits(visits).groupBy("permit", F.year("inspection_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("sum_score"), F.min("score").alias("worst"),
        F.min("inspection_date").alias("first_date"), F.max("inspection_date").alias("last_date"),
        F.max(F.struct("inspection_date", "_ord", "score")).alias("latest_key"),
        F.sum(w).alias("sum_w"), F.sum(w * F.col("score")).alias("sum_ws")).select(*PARTIAL_COLUMNS)


def reputation_backtest(visits: DataFrame, half_life_days: float = HALF_LIFE_DAYS,
                        min_n: int = MIN_VISITS) -> DataFrame:
    """What each permit's record and latest score said at a year's end, and how it scored the year after.

    One row per permit and year with a scored visit, once it has ``min_n`` of
    them. ``n``, ``latest`` and ``weighted`` are those of ``score_rollup`` over
    the visits up to that year; ``next_n`` and ``next_mean`` describe the next
    year. A permit has one row of sums per year, so the running sums take a few
    dozen rows however many visits it has.
    """
    by_year = Window.partitionBy("permit").orderBy("year")
    so_far = by_year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.lead("year").over(by_year) == F.col("year") + 1
    return yearly_partials(visits, half_life_days).select(
        "year", "permit", F.sum("n").over(so_far).alias("n"), F.col("latest_key.score").alias("latest"),
        F.try_divide(F.sum("sum_ws").over(so_far), F.sum("sum_w").over(so_far)).alias("weighted"),
        F.when(follows, F.lead("n").over(by_year)).otherwise(0).cast("bigint").alias("next_n"),
        F.when(follows, F.lead("sum_score").over(by_year) / F.lead("n").over(by_year)).alias("next_mean"),
    ).filter(F.col("n") >= min_n)


def eligible_permits(rollup: DataFrame, min_n: int = MIN_VISITS, since: str = RECENT_SINCE) -> DataFrame:
    """Permits with at least ``min_n`` scored visits, the last on or after ``since``.

    Adds the unrounded ``gap = latest - weighted``.
    """
    return (rollup.filter((F.col("n") >= min_n) & (F.col("last_date") >= F.lit(since).cast("date")))
            .select("permit", "n", "mean", "latest", "weighted", "last_date",
                    (F.col("latest") - F.col("weighted")).alias("gap")))


def _ranked(eligible: DataFrame, establishments: DataFrame, order, k: int) -> DataFrame:
    top = eligible.orderBy(*order).limit(k)
    names = establishments.select(F.col("permit").alias("_p"), "establishment_name")
    # The top-k result has at most k rows, so this window runs on one tiny partition.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(names, ranked["permit"] == names["_p"], "left")
            .select(*RANKED_COLUMNS))


def reputation_gap(eligible: DataFrame, establishments: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest gaps (latest above weighted), ties by permit text."""
    return _ranked(eligible, establishments, [F.col("gap").desc(), F.col("permit").asc()], k)


def persistently_low(eligible: DataFrame, establishments: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` lowest weighted scores, ties by permit text."""
    return _ranked(eligible, establishments, [F.col("weighted").asc(), F.col("permit").asc()], k)


def gap_table(eligible: DataFrame, flagged: DataFrame) -> DataFrame:
    """Every eligible permit as a scatter point: x weighted (1 dp), y latest (0 dp).

    ``flagged`` marks members of ``flagged`` (the reputation-gap list, at most
    a dozen rows, hence broadcast).
    """
    marks = F.broadcast(flagged.select(F.col("permit").alias("_fp")).distinct())
    return (eligible.join(marks, eligible["permit"] == marks["_fp"], "left")
            .select("permit", F.round("weighted", 1).alias("x"), F.round("latest", 0).alias("y"),
                    F.col("_fp").isNotNull().alias("flagged")))


PROFILE_COLUMNS = ["permit", "establishment_name", "address", "zip", "lat", "lon", "n", "latest",
                   "weighted", "mean", "worst", "first_date", "last_date"]


def establishment_profiles(rollup: DataFrame, establishments: DataFrame) -> DataFrame:
    """Published profile per scored permit.

    Identity comes from the dimension (``''`` when unknown); coordinates are
    rounded to 5 decimals and scores to 1.
    """
    dim = establishments.select(F.col("permit").alias("_p"), F.col("establishment_name").alias("_name"),
                                F.col("address").alias("_addr"), F.col("zip").alias("_zip"),
                                F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    j = rollup.join(dim, rollup["permit"] == dim["_p"], "left")
    return j.select(
        "permit", F.coalesce("_name", F.lit("")).alias("establishment_name"),
        F.coalesce("_addr", F.lit("")).alias("address"), F.coalesce("_zip", F.lit("")).alias("zip"),
        F.round("_lat", 5).alias("lat"), F.round("_lon", 5).alias("lon"), "n",
        F.round("latest", 1).alias("latest"), F.round("weighted", 1).alias("weighted"),
        F.round("mean", 1).alias("mean"), F.round("worst", 1).alias("worst"),
        "first_date", "last_date")
