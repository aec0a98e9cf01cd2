"""Forecasts of establishments' next scores from their own record and everyone's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTOFF = "2025-01-01"


def forecast_scores(scored: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Per permit: ``n`` scored visits before ``cutoff``, a ``forecast`` from these and the ``actual`` mean since.

    A permit's own mean counts in full where permits differ much and their visits
    little, and hardly at all where scores are mostly chance; the rest of the
    forecast is the mean of all permits. Both variances are estimated from all
    earlier visits (a random-effects model of unequal groups), so nothing needs
    setting. A permit without earlier visits gets the mean of all. Everything is
    a sum that Spark combines before it shuffles; only the sums over permits
    are fed back to the rows.
    """
    before = F.col("inspection_date") < F.lit(cutoff).cast("date")
    earlier = F.when(before, F.col("score"))
    permits = scored.groupBy("permit").agg(
        F.count(earlier).alias("n"), F.avg(earlier).alias("own"), F.var_pop(earlier).alias("spread"),
        F.min(earlier).alias("low"), F.max(earlier).alias("high"), F.avg(F.when(~before, F.col("score"))).alias("actual"))

    n, own = F.col("n"), F.col("own")
    sums = permits.where("n > 0").agg(
        F.sum("n").alias("visits"), F.count(F.lit(1)).alias("permits"), F.sum(n * F.col("spread")).alias("inside"),
        F.sum(n * own).alias("total"), F.sum(n * own * own).alias("squares"),
        F.sum(n.cast("double") * n).alias("sizes"), F.min("low").alias("lowest"), F.max("high").alias("highest"))
    within = F.try_divide("inside", F.col("visits") - F.col("permits"))
    among = F.col("squares") - F.try_divide(F.col("total") * F.col("total"), F.col("visits"))
    between = F.try_divide(among - (F.col("permits") - 1) * within,
                           F.col("visits") - F.try_divide("sizes", F.col("visits")))
    model = sums.select(F.struct(within.alias("within"), F.greatest(between, F.lit(0.0)).alias("between"),
                                 F.try_divide("total", F.col("visits")).alias("mean"), "lowest", "highest")).scalar()

    weighed = permits.withColumn("model", model).withColumn("trust", F.coalesce(F.try_divide(
        n * F.col("model.between"), n * F.col("model.between") + F.col("model.within")), F.lit(0.0)))
    level = weighed.agg(F.try_divide(F.sum(F.col("trust") * own), F.sum("trust"))).scalar()
    common = F.coalesce(level, F.col("model.mean"))
    forecast = F.col("trust") * F.coalesce(own, F.lit(0.0)) + (1 - F.col("trust")) * common
    return weighed.select("permit", "n", F.when(F.col("model.mean").isNotNull(), F.greatest(
        F.least(forecast, F.col("model.highest")), F.col("model.lowest"))).alias("forecast"), "actual")
