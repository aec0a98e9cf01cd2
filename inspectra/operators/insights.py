"""Dataset-wide insights: headline counts, trends, distributions and rankings.

Global figures are single aggregates; where a result combines figures from
two tables, the second enters as a scalar subquery (evaluated once and
passed to every task) rather than a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import code_number, codes_strict

TREND_SINCE = "2005-01-01"
TREND_MORE_THAN = 200
ZIP_MIN_VISITS = 300
TOP_CODES = 12

# Score bands: label, inclusive lower bound, exclusive upper bound.
SCORE_BANDS = [
    ("<70", 0.0, 70.0),
    ("70-74", 70.0, 75.0),
    ("75-79", 75.0, 80.0),
    ("80-84", 80.0, 85.0),
    ("85-89", 85.0, 90.0),
    ("90-94", 90.0, 95.0),
    ("95-97", 95.0, 98.0),
    ("98-99", 98.0, 100.0),
    ("100", 100.0, 101.0),
]


def _year(c="inspection_date"):
    return F.year(F.col(c)).cast("int")


def headline_counts(visits: DataFrame, facts: DataFrame) -> DataFrame:
    """Visits, scored visits, distinct permits, catalogue-matched citations, date range."""
    n_visits = visits.agg(F.count(F.lit(1))).scalar()
    n_scored = visits.agg(F.count_if(F.col("score") > 0)).scalar()
    return facts.agg(
        F.count_distinct("permit").alias("permits"),
        F.count_if(F.col("category").isNotNull()).alias("citations"),
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
    ).select(n_visits.alias("visits"), n_scored.alias("scored"), "permits", "citations",
             "first_date", "last_date")


def yearly_trend(scored: DataFrame, since: str = TREND_SINCE, more_than: int = TREND_MORE_THAN) -> DataFrame:
    """Per year since ``since``: count, interpolated quartiles and mean (2 dp).

    Years with ``more_than`` visits or fewer are dropped. ``percentile`` keeps a
    count per distinct score, so its state stays small however many visits a
    year has.
    """
    q = F.percentile("score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (scored.filter(F.col("inspection_date") >= F.lit(since).cast("date"))
            .groupBy(_year().alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.avg("score").alias("_mean"))
            .filter(F.col("n") > more_than)
            .select("year", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), F.round("_mean", 2).alias("mean")))


def approx_yearly_quantiles(scored: DataFrame, since: str = TREND_SINCE,
                            more_than: int = TREND_MORE_THAN, accuracy: int = 10000) -> DataFrame:
    """``yearly_trend`` quartiles from a mergeable sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (scored.filter(F.col("inspection_date") >= F.lit(since).cast("date"))
            .groupBy(_year().alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .filter(F.col("n") > more_than)
            .select("year", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def approx_permits_by_year(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct permits per year from a HyperLogLog++ sketch."""
    return (facts.groupBy(_year().alias("year"))
            .agg(F.approx_count_distinct("permit", rsd).cast("double").alias("permits")))


def band_table(spark: SparkSession) -> DataFrame:
    """The nine fixed score bands."""
    return spark.createDataFrame(SCORE_BANDS, "band string, lower double, upper double")


def score_band_label(score="score"):
    s = F.col(score)
    expr = None
    for label, lo, hi in SCORE_BANDS:
        cond = (s >= lo) & (s < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def score_distribution(scored: DataFrame) -> DataFrame:
    """Counts and shares (percent of scored visits) over the nine bands; empty bands show 0."""
    total = scored.agg(F.count(F.lit(1))).scalar()
    counts = (scored.select(score_band_label().alias("_band")).filter(F.col("_band").isNotNull())
              .groupBy("_band").agg(F.count(F.lit(1)).alias("_n")))
    bands = F.broadcast(band_table(scored.sparkSession))
    joined = bands.join(counts, bands["band"] == counts["_band"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select("band", "lower", "upper", n.alias("n"),
                         F.try_divide(n * 100.0, total).alias("share"))


def zip_stats(scored: DataFrame, establishments: DataFrame, min_n: int = ZIP_MIN_VISITS) -> DataFrame:
    """Per dimension ZIP with at least ``min_n`` scored visits: median, mean, distinct permits."""
    dim = establishments.select(F.col("permit").alias("_p"), "zip").filter(
        F.col("zip").isNotNull() & (F.btrim(F.col("zip")) != ""))
    joined = scored.join(dim, scored["permit"] == dim["_p"], "inner")
    return (joined.groupBy("zip").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("score", 0.5).alias("median"),
        F.avg("score").alias("mean"), F.count_distinct("permit").alias("permits"))
        .filter(F.col("n") >= min_n))


def top_violations(facts: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """The ``k`` most cited catalogue codes with text and category, ties in numeric code order."""
    counts = (facts.filter(F.col("category").isNotNull())
              .groupBy(F.col("cited_code").alias("code"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("explanation").alias("explanation"),
                   F.min("category").alias("category")))
    order = [F.col("n").desc(), F.col("code").try_cast("double").asc_nulls_last(), F.col("code").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "code", "n", "explanation", "category")


def coverage_counts(visits: DataFrame, establishments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Unscored and zero visits, dimension completeness and geocoded profiles."""
    def filled(c):
        return F.col(c).isNotNull() & (F.btrim(F.col(c)) != "")
    dim = establishments.agg(F.count(F.lit(1)).alias("dim_rows"),
                             F.count_if(filled("address")).alias("with_address"),
                             F.count_if(filled("zip")).alias("with_zip"))
    geocoded = profiles.agg(F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull())).scalar()
    nulls = visits.agg(F.count_if(F.col("score").isNull())).scalar()
    zeros = visits.agg(F.count_if(F.col("score") == 0)).scalar()
    return dim.select(nulls.alias("null_scores"), zeros.alias("zero_scores"), "dim_rows",
                      "with_address", "with_zip", geocoded.alias("geocoded"))


def code_map(codes: DataFrame) -> DataFrame:
    """Catalogue keyed by integer-normalised code (``07`` and ``7.0`` become ``7``)."""
    return (codes.select(code_number("code").alias("code"), "explanation", "category")
            .filter(F.col("code").isNotNull()))


def scores_by_type(scored: DataFrame) -> DataFrame:
    """Count and mean score per year and inspection type (NULL type is its own group)."""
    return (scored.groupBy(_year().alias("year"), "inspection_type")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean")))


def seasonality(visits: DataFrame, facts: DataFrame) -> DataFrame:
    """Visits, citations and citations per visit by calendar month."""
    month = F.month("inspection_date").cast("int")
    v = visits.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("visits"))
    c = (facts.filter(F.col("cited_code").isNotNull()).groupBy(month.alias("_m"))
         .agg(F.count(F.lit(1)).alias("_c")))
    joined = v.join(c, v["month"] == c["_m"], "left")
    cit = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    return joined.select("month", "visits", cit.alias("citations"),
                         F.try_divide(cit.cast("double"), F.col("visits")).alias("per_visit"))


def repeat_offenders(facts: DataFrame, min_dates: int = 2) -> DataFrame:
    """Permit and code pairs cited on at least ``min_dates`` distinct dates."""
    return (facts.filter(F.col("cited_code").isNotNull())
            .groupBy("permit", "cited_code")
            .agg(F.count_distinct("inspection_date").alias("dates"),
                 F.min("inspection_date").alias("first_date"),
                 F.max("inspection_date").alias("last_date"))
            .filter(F.col("dates") >= min_dates))


def dataset_summary(facts: DataFrame) -> DataFrame:
    """Rows, distinct permits, date range and distinct scrape dates of the facts."""
    return facts.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("permit").alias("permits"),
                     F.min("inspection_date").alias("first_date"), F.max("inspection_date").alias("last_date"),
                     F.count_distinct("scrape_date").alias("scrape_dates"))


def multi_scrape_permits(facts: DataFrame) -> DataFrame:
    """Permits seen in more than one distinct scrape."""
    return (facts.groupBy("permit").agg(F.count_distinct("scrape_date").alias("scrapes"))
            .filter(F.col("scrapes") > 1))


def disappeared_permits(facts: DataFrame, cutoff: str = "2025-06-01") -> DataFrame:
    """Permits scraped before ``cutoff`` and never on or after it."""
    c = F.lit(cutoff).cast("date")
    return (facts.groupBy("permit")
            .agg(F.count_if(F.col("scrape_date") < c).alias("_before"),
                 F.count_if(F.col("scrape_date") >= c).alias("_after"))
            .filter((F.col("_before") > 0) & (F.col("_after") == 0)).select("permit"))


def score_history(facts: DataFrame, permit: str) -> DataFrame:
    """Distinct (inspection date, scrape date, score) of one permit."""
    return (facts.filter(F.col("permit") == permit)
            .select("inspection_date", "scrape_date", "score").distinct())


def violation_points(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """What each catalogue code costs, from the points printed behind it in valid report lines (``17/3``).

    A citation is one permit, date, type and code, however often it is
    reported; its points are the largest printed for it. ``priced`` counts the
    citations with known points, ``total`` and ``mean`` add them up.
    """
    token = F.explode(F.regexp_extract_all("violations", F.lit(r"\S+"), 0))
    printed = F.regexp_extract("token", r"^[^/]*/([0-9]{1,3})$", 1)
    cited = (lines.select("permit", "inspection_date", "inspection_type", token.alias("token"))
             .select("permit", "inspection_date", "inspection_type", F.get(codes_strict("token"), F.lit(0)).alias("code"),
                     F.when(printed != "", printed).cast("bigint").alias("points"))
             .join(codes.select(F.col("code").cast("string").alias("code")).distinct(), "code", "left_semi"))
    citations = cited.groupBy("permit", "inspection_date", "inspection_type", "code").agg(F.max("points").alias("points"))
    return citations.groupBy("code").agg(
        F.count(F.lit(1)).alias("citations"), F.count("points").alias("priced"), F.sum("points").alias("total"),
        F.avg("points").alias("mean"))


def coverage_gaps(facts: DataFrame, min_days: int = 7) -> DataFrame:
    """The longest runs of at least ``min_days`` days between two visits on which no establishment was visited."""
    # One row per calendar day at most, so the ordering over all of them stays small.
    days = facts.select("inspection_date").distinct()
    following = F.lead("inspection_date").over(Window.orderBy("inspection_date"))
    length = F.datediff("next", "inspection_date") - 1
    return (days.withColumn("next", following).filter(length >= min_days)
            .select(F.date_add("inspection_date", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"),
                    length.cast("int").alias("days")))
