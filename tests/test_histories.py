"""Follow-ups and changed scores on hand-made visits."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from inspectra.operators import histories, visits


@pytest.fixture()
def many_years(spark):
    """Visits of two permits over several years, two of them on one day, and some without a permit or date."""
    days = [("1", "2019-12-31"), ("1", "2020-01-01"), ("1", "2020-01-01"), ("1", "2020-06-01"), ("1", "2023-01-01"),
            ("2", "2020-12-31"), ("2", "2021-01-01"), (None, "2020-01-01"), ("1", None)]
    rows = [(p, d, "REGULAR" if i % 2 else None, float(90 + i), 100 - i) for i, (p, d) in enumerate(days)]
    return spark.createDataFrame(rows, "permit string, day string, inspection_type string, score double, _ord int").select(
        "permit", F.to_date("day").alias("inspection_date"), "inspection_type", "score", "_ord")


def test_visits_are_numbered_across_years(many_years):
    by_date = Window.partitionBy("permit").orderBy("inspection_date", "_ord")
    want = many_years.dropna(subset=["permit", "inspection_date"]).select(
        "permit", "score", F.row_number().over(by_date).alias("seq"), F.count("*").over(Window.partitionBy("permit")).alias("n"))
    got = histories.visit_sequence(many_years).select("permit", "score", "seq", (F.col("newest") + F.col("seq") - 1).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_visits_are_shuffled_once_to_be_numbered(spark, many_years):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused before it runs
    try:
        plan = histories.visit_sequence(many_years)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan


def test_detail_counts_no_visits_again(spark, many_years):
    facts = spark.createDataFrame([("1", "2020-06-01", "REGULAR", "7", "Food")],
                                  "permit string, day string, inspection_type string, cited_code string, category string")
    facts = facts.withColumn("inspection_date", F.to_date("day"))
    codes = spark.createDataFrame([("7", "Food", "Cold food")], "code string, category string, explanation string")
    plain = histories.visit_detail(histories.visit_histories(many_years, facts), codes)
    numbered = histories.visit_detail(histories.visit_histories(many_years, facts, kept=("newest",)), codes)
    assert sorted(map(str, numbered.collect())) == sorted(map(str, plain.collect()))
    joins = [d._jdf.queryExecution().optimizedPlan().toString().count("Join ") for d in (plain, numbered)]
    assert joins[1] == 2 < joins[0]


def test_followup_outcomes(spark):
    d = [dt.date(2024, 1, i) for i in range(1, 10)]
    rows = [("1", d[0], "REGULAR", ["2", "10"]), ("1", d[0], "FOLLOWUP", ["2"]), ("1", d[2], "FOLLOWUP", ["10", "3"]),
            ("1", d[3], "FOLLOWUP", ["2"]), ("1", d[4], "REGULAR", ["5"]), ("1", d[5], "REGULAR", []),
            ("1", d[5], "FOLLOWUP", ["5"]), ("2", d[0], "REGULAR", ["7"]), ("2", d[1], None, []),
            ("2", d[7], "FOLLOWUP", [])]
    df = spark.createDataFrame(rows, "permit string, inspection_date date, inspection_type string, codes array<string>")
    got = [tuple(r) for r in histories.followup_outcomes(df).orderBy("permit", "inspection_date").collect()]
    assert got == [("1", d[0], ["2", "10"], d[2], 2, ["2"], ["10"]), ("1", d[4], ["5"], None, None, None, None),
                   ("2", d[0], ["7"], d[7], 7, ["7"], [])]


def test_score_revisions(spark):
    day, s = dt.date(2024, 1, 1), [dt.date(2025, 1, i) for i in range(1, 6)]
    rows = [("1", day, None, 92.0, s[0]), ("1", day, None, 92.0, s[0]), ("1", day, None, 92.0, s[1]),
            ("1", day, None, 0.0, s[2]), ("1", day, None, 95.0, s[3]), ("1", day, None, 90.0, s[3]),
            ("1", day, None, 92.0, s[4]), ("2", day, "REGULAR", 80.0, s[0])]
    df = spark.createDataFrame(rows, "permit string, inspection_date date, inspection_type string, score double, "
                                     "scrape_date date")
    got = [tuple(r) for r in visits.score_revisions(df).orderBy("scrape_date").collect()]
    assert got == [("1", day, None, s[3], s[1], [92.0], [90.0, 95.0]), ("1", day, None, s[4], s[3], [90.0, 95.0], [92.0])]
