"""Table operators on small hand-built rows: cleaning to facts, entities, scores, insights, boundaries."""

import datetime as dt
import re

import numpy as np
from pyspark.sql import functions as F

from inspectra import schemas
from inspectra.operators import cleaning, histories, insights, scoring, visits

D = dt.date


def _raw(spark, rows):
    """Raw log rows from (permit, name, address, date, type, score, violations, scrape date, feed)."""
    return spark.createDataFrame(
        [(p, n, a, d, t, "FOOD", s, v, sd, "", "", f"{feed}.csv", feed, i)
         for i, (p, n, a, d, t, s, v, sd, feed) in enumerate(rows)], schemas.RAW_LOG)


def _codes(spark):
    return spark.createDataFrame([(str(i), "C", f"Code {i}") for i in range(1, 59)],
                                 "code string, category string, explanation string")


def _dims(spark):
    return spark.createDataFrame([], schemas.ESTABLISHMENTS)


RAW = [  # permit, name, address, date, type, score, violations, scrape date, feed
    ("Permit #", "Establishment Name", "", "Date", "", "", "", "2025-03-01", "live"),
    ("101", "BLUE FIG", "12 OAK ST", "05-Mar-2024", "REGULAR", "92", "10 9", "2025-03-01", "live"),
    ("101", "BLUE FIG", "12 OAK ST", "2024-03-05", "FOLLOWUP", "100", "", "2025-03-01", "live"),
    ("102", "RED HEN", "9 MILL RD", "2025-01-10", "COMPLAINT", "0", "", "2025-03-01", "live"),
    ("102", "RED HEN", "9 MILL RD", "2025-02-01", "REGULAR", "97", "605", "2025-03-01", "live"),
    ("103", "GREEN CAFE", "", "soon", "REGULAR", "99", "", "2025-03-01", "live"),
    ("101", "BLUE FIG", "12 OAK ST", "2024-03-05", "REGULAR", "92", "9 10", "2020-01-01", "history"),
    ("104", "OLD DINER", "", "2019-06-01", "TYPE_12", "", "", "2020-01-01", "history"),
]


def test_raw_to_facts_small_case(spark):
    raw = _raw(spark, RAW)
    reasons = {r.reason: r.row_count for r in cleaning.rejected_counts(raw).collect()}
    assert reasons == {"header": 1, "bad_date": 1, "valid": 6}
    facts = cleaning.facts_with_order(raw, _codes(spark), _dims(spark))
    assert facts.count() == 6
    v = visits.inspection_visits_with_order(facts)
    status = sorted(r.status for r in v.collect())
    assert status == ["scored", "scored", "scored", "unscored", "zero"]
    assert facts.select("permit").distinct().count() == 3
    assert facts.filter(F.col("category").isNotNull()).count() == 2
    # The live line comes before the history copy of the same visit.
    kept = facts.filter("permit = '101' AND cited_code = '9'").collect()[0]
    assert kept.source_file == "live.csv" and kept.scrape_date == D(2025, 3, 1)
    rollup = {r.permit: r for r in scoring.score_rollup(v).collect()}
    assert set(rollup) == {"101", "102"}
    assert rollup["101"].latest == 100.0          # same day: later in report order wins


def test_lines_move_once_before_their_codes_are_exploded(spark):
    """Lines are dealt by visit, and no row per cited code is shuffled again to find the first ones."""
    raw = spark.createDataFrame([], schemas.RAW_LOG)
    plan = cleaning.facts_with_order(raw, _codes(spark), _dims(spark))._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Generate explode") < plan.index("REPARTITION_BY_COL")


def test_lines_are_shuffled_without_repeated_columns(spark):
    raw = spark.createDataFrame([], schemas.RAW_LOG)
    plan = cleaning.facts_with_order(raw, _codes(spark), _dims(spark))._jdf.queryExecution().analyzed().toString()
    shuffled = plan[plan.index("RepartitionByExpression"):].splitlines()[1]
    assert "source_file" in shuffled and not re.search(r"_ord#\d+[,\]]", shuffled)


def test_equal_places_in_the_report_are_told_apart_by_name(spark):
    """Two lines with the same file and line number, or none: the first by name gives the score."""
    def line(name: str, score: str, row_no: int | None) -> tuple:
        values = {"permit": "101", "establishment_name": name, "inspection_date": "2024-03-05", "score": score,
                  "feed": "live", "source_file": "a.csv" if row_no else None, "row_no": row_no}
        return tuple(values.get(f.name) for f in schemas.RAW_LOG.fields)
    for row_no in (7, None):
        raw = spark.createDataFrame([line("B", "80", row_no), line("A", "90", row_no), line("B", "70", row_no)], schemas.RAW_LOG)
        facts = cleaning.facts_with_order(raw, _codes(spark), _dims(spark)).collect()
        assert [(f.score, f.row_no, f.source_file, f.scrape_date) for f in facts] == [
            (90.0, row_no, "a.csv" if row_no else None, None)]


def test_dedup_survives_many_copies_and_repartitioning(spark):
    raw = _raw(spark, RAW * 50)
    facts = cleaning.facts_with_order(raw, _codes(spark), _dims(spark))
    again = cleaning.facts_with_order(raw.repartition(7), _codes(spark), _dims(spark))
    cols = schemas.FACT_COLUMNS
    assert sorted(map(tuple, facts.select(*cols).collect()), key=str) == \
        sorted(map(tuple, again.select(*cols).collect()), key=str)
    assert facts.count() == 6


def test_scores_need_no_join_with_establishments(spark):
    facts = cleaning.facts_with_order(_raw(spark, RAW), _codes(spark), _dims(spark))
    found = visits.inspection_visits_with_order(facts)
    assert "Join" in found._jdf.queryExecution().optimizedPlan().toString()  # visits carry canonical names
    assert "Join" not in scoring.score_rollup(found, as_of=F.lit(D(2025, 1, 1)))._jdf.queryExecution().optimizedPlan().toString()


def test_facts_stored_before_names_are_the_same(spark):
    twice = _dims(spark).unionByName(_dims(spark))  # a permit listed twice repeats its facts
    raw = _raw(spark, RAW)
    want = cleaning.facts_with_order(raw, _codes(spark), twice)
    got = cleaning.facts_with_order(raw, _codes(spark), twice, stored=lambda rows: rows)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def _visits(spark, rows):
    return spark.createDataFrame(rows, "permit string, inspection_date date, score double") \
        .withColumn("_ord", F.struct(F.lit(0).alias("o")))


def test_weighted_score(spark):
    v = _visits(spark, [("1", D(2020, 1, 1), 70.0), ("1", D(2021, 12, 31), 100.0)])
    r = scoring.score_rollup(v, as_of=F.lit(D(2021, 12, 31))).collect()[0]
    assert abs(r.weighted - 90.0) < 1e-9 and r.mean == 85.0 and r.latest - r.weighted == 10.0
    rng = np.random.default_rng(3)
    rows = [(str(p), D(2010, 1, 1) + dt.timedelta(days=int(d)), float(s))
            for p in range(20) for d, s in zip(rng.integers(0, 5000, 15), rng.integers(60, 101, 15))]
    for r in scoring.score_rollup(_visits(spark, rows)).collect():
        assert r.worst - 1e-9 <= r.weighted <= 100.0 + 1e-9


def test_code_sets_sorted_numerically(spark):
    facts = spark.createDataFrame([("1", D(2024, 1, 1), "REGULAR", c, "C") for c in ["10", "9", "10"]],
                                  "permit string, inspection_date date, inspection_type string, cited_code string, "
                                  "category string")
    assert histories.code_sets(facts).collect()[0].codes == ["9", "10"]


def test_yearly_trend_quartiles_and_threshold(spark):
    scored = spark.createDataFrame([("1", D(2024, 5, 1), s) for s in [90.0, 95.0, 98.0, 100.0]],
                                   "permit string, inspection_date date, score double")
    r = insights.yearly_trend(scored, more_than=0).collect()[0]
    assert (r.q1, r.median, r.q3) == (93.75, 96.5, 98.5)
    many = spark.createDataFrame([("1", D(2024, 5, 1), 90.0)] * 200, "permit string, inspection_date date, "
                                                                      "score double")
    assert insights.yearly_trend(many).count() == 0
    assert insights.yearly_trend(many.union(many.limit(1))).count() == 1


def test_score_bands(spark):
    scored = spark.createDataFrame([(s,) for s in [69.9, 70.0, 97.9, 98.0, 100.0]], "score double")
    got = {r.band: r.n for r in insights.score_distribution(scored).collect()}
    assert got == {"<70": 1, "70-74": 1, "75-79": 0, "80-84": 0, "85-89": 0, "90-94": 0, "95-97": 1,
                   "98-99": 1, "100": 1}


def test_zip_threshold_keeps_exactly_300(spark):
    scored = spark.createDataFrame([("1", 90.0)] * 300 + [("2", 80.0)] * 299, "permit string, score double")
    dims = spark.createDataFrame([("1", "46107"), ("2", "46101")], "permit string, zip string")
    assert [r.zip for r in insights.zip_stats(scored, dims).collect()] == ["46107"]


def test_approximate_insights_within_their_bounds(spark):
    import os
    from inspectra.plans import facts as fact_jobs, insights as insight_jobs
    from inspectra.plans.context import Inspections
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ctx = Inspections(spark, base)
    scored = ctx.scored.filter("inspection_date >= DATE'2005-01-01'").select(
        F.year("inspection_date").alias("year"), "score").toPandas()
    approx = {r.year: r for r in insight_jobs.approx_yearly_quantiles(spark, base).collect()}
    exact_n = scored.groupby("year").size()
    assert set(approx) == {y for y, n in exact_n.items() if n > 200}
    for year, r in approx.items():
        s = np.sort(scored[scored.year == year].score.values)
        n = len(s)
        assert r.n == n
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
            assert hi > lo                                   # a score present in the year
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n   # rank within 1% of n
    exact = ctx.facts.groupBy(F.year("inspection_date").alias("year")).agg(
        F.count_distinct("permit").alias("n")).toPandas().set_index("year").n
    est = {r.year: r.permits for r in fact_jobs.approx_permits_by_year(spark, base).collect()}
    within = [abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact.index]
    assert set(est) == set(exact.index) and sum(within) >= 0.95 * len(within)
