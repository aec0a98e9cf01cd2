"""Rankings, profiles, counts and map operators on small tables with results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from inspectra import schemas
from inspectra.operators import histories, insights, scoring

D = dt.date
FACT = ("permit string, inspection_date date, inspection_type string, score double, cited_code string, "
        "category string, explanation string, scrape_date date")


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture(scope="module")
def establishments(spark):
    return spark.createDataFrame([
        ("A", "Blue Fig", "12 OAK ST", "46107", None, None, None, 3, 39.768456, -86.158061),
        ("B", "Red Hen", " ", "", None, None, None, 1, None, None),
        ("C", None, "9 MILL RD", "46201", None, None, None, 1, 39.7, None),
    ], schemas.ESTABLISHMENTS)


@pytest.fixture(scope="module")
def rollup(spark):
    """A and E tie on the gap; B has a visit too few; C was last visited a day too early."""
    first = D(2015, 1, 1)
    return spark.createDataFrame([
        ("E", 10, 90.0, 70.0, first, D(2025, 3, 1), 96.0, 91.0),
        ("A", 10, 91.26, 70.04, first, D(2025, 1, 1), 95.0, 90.0),
        ("B", 9, 90.0, 70.0, first, D(2025, 3, 1), 100.0, 60.0),
        ("C", 10, 90.0, 70.0, first, D(2024, 12, 31), 100.0, 60.0),
        ("D", 12, 90.0, 70.0, first, D(2025, 6, 1), 80.4, 92.46),
    ], "permit string, n long, mean double, worst double, first_date date, last_date date, latest double, "
       "weighted double")


@pytest.fixture(scope="module")
def facts(spark):
    """Permit 1 has codes on three visits, one of them without a type; 605 is not in the catalogue."""
    a, b = D(2025, 5, 31), D(2025, 6, 1)
    return spark.createDataFrame([
        ("1", D(2024, 1, 1), "REGULAR", 80.0, "10", "Food", "Ten", a),
        ("1", D(2024, 1, 1), "REGULAR", 80.0, "9", "Food", "Nine", a),
        ("1", D(2024, 1, 1), "REGULAR", 80.0, "605", None, None, a),
        ("1", D(2024, 1, 1), "FOLLOWUP", 100.0, None, None, None, a),
        ("1", D(2024, 1, 2), "REGULAR", 90.0, "605", None, None, b),
        ("1", D(2024, 2, 3), None, None, "9", "Food", "Nine", b),
        ("2", D(2023, 2, 1), "REGULAR", 0.0, "10", "Food", "Ten", a),
        ("3", D(2025, 2, 1), "REGULAR", 70.0, "2", "Food", "Two", b),
    ], FACT)


@pytest.fixture(scope="module")
def visits(facts):
    """One row per visit; same-day visits of permit 1 stand in the order follow-up, regular."""
    order = F.when(F.col("inspection_type") == "FOLLOWUP", 1).otherwise(2)
    return (facts.select("permit", "inspection_date", "inspection_type", "score").distinct()
            .withColumn("_ord", F.struct(order.alias("o"))))


def test_eligible_permits(rollup):
    got = rows(scoring.eligible_permits(rollup).select("permit", F.round("gap", 6)), "permit")
    assert got == [("A", 5.0), ("D", -12.06), ("E", 5.0)]


def test_rankings_break_ties_by_permit(rollup, establishments):
    eligible = scoring.eligible_permits(rollup)
    gap = rows(scoring.reputation_gap(eligible, establishments, k=2).select("rank", "permit", "establishment_name"), "rank")
    assert gap == [(1, "A", "Blue Fig"), (2, "E", None)]
    low = rows(scoring.persistently_low(eligible, establishments).select("rank", "permit", "weighted"), "rank")
    assert low == [(1, "A", 90.0), (2, "E", 91.0), (3, "D", 92.46)]


def test_gap_table_marks_the_flagged(rollup, establishments):
    eligible = scoring.eligible_permits(rollup)
    points = scoring.gap_table(eligible, scoring.reputation_gap(eligible, establishments, k=1))
    assert rows(points, "permit") == [("A", 90.0, 95.0, True), ("D", 92.5, 80.0, False), ("E", 91.0, 96.0, False)]


def test_profiles_are_rounded_and_blank_where_unknown(rollup, establishments):
    got = {r.permit: r for r in scoring.establishment_profiles(rollup, establishments).collect()}
    assert len(got) == 5
    assert tuple(got["A"])[:11] == ("A", "Blue Fig", "12 OAK ST", "46107", 39.76846, -86.15806, 10, 95.0, 90.0, 91.3, 70.0)
    assert tuple(got["D"])[:9] == ("D", "", "", "", None, None, 12, 80.4, 92.5)
    assert (got["C"].establishment_name, got["C"].zip, got["C"].lat, got["C"].lon) == ("", "46201", 39.7, None)


def test_histories_number_visits_and_list_catalogue_codes(visits, facts):
    got = rows(histories.visit_histories(visits, facts).filter("permit = '1'"), "seq")
    assert got == [("1", 1, D(2024, 1, 1), "FOLLOWUP", 100.0, []),
                   ("1", 2, D(2024, 1, 1), "REGULAR", 80.0, ["9", "10"]),
                   ("1", 3, D(2024, 1, 2), "REGULAR", 90.0, []),
                   ("1", 4, D(2024, 2, 3), None, None, [])]


def test_headline_and_dataset_counts(visits, facts):
    assert rows(insights.headline_counts(visits, facts)) == [(6, 4, 3, 5, D(2023, 2, 1), D(2025, 2, 1))]
    assert rows(insights.dataset_summary(facts)) == [(8, 3, D(2023, 2, 1), D(2025, 2, 1), 2)]


def test_coverage_counts(visits, establishments, rollup):
    profiles = scoring.establishment_profiles(rollup, establishments)
    assert rows(insights.coverage_counts(visits, establishments, profiles)) == [(1, 1, 3, 2, 2, 1)]


def test_top_violations_break_ties_by_number(facts):
    assert rows(insights.top_violations(facts, k=2), "rank") == [(1, "9", 2, "Nine", "Food"), (2, "10", 2, "Ten", "Food")]


def test_code_map(spark):
    codes = spark.createDataFrame([("07", "Food", "Seven"), ("12.0", "Site", "Twelve"), ("none", "Site", "?"),
                                   (None, "Site", "?")], "code string, category string, explanation string")
    assert rows(insights.code_map(codes), "code") == [("12", "Twelve", "Site"), ("7", "Seven", "Food")]


def test_scrapes_of_permits(facts):
    assert rows(insights.multi_scrape_permits(facts)) == [("1", 2)]
    assert rows(insights.disappeared_permits(facts, "2025-06-01")) == [("2",)]
    assert rows(insights.score_history(facts, "1"), "inspection_date", "score") == [
        (D(2024, 1, 1), D(2025, 5, 31), 80.0), (D(2024, 1, 1), D(2025, 5, 31), 100.0),
        (D(2024, 1, 2), D(2025, 6, 1), 90.0), (D(2024, 2, 3), D(2025, 6, 1), None)]


def test_repeat_offenders_count_dates(facts):
    assert rows(insights.repeat_offenders(facts), "cited_code") == [
        ("1", "605", 2, D(2024, 1, 1), D(2024, 1, 2)), ("1", "9", 2, D(2024, 1, 1), D(2024, 2, 3))]


def test_seasonality_and_types(visits, facts):
    assert rows(insights.seasonality(visits, facts), "month") == [(1, 3, 4, 4 / 3), (2, 3, 3, 1.0)]
    scored = visits.filter("score > 0")
    assert rows(insights.scores_by_type(scored), "year", "inspection_type") == [
        (2024, "FOLLOWUP", 1, 100.0), (2024, "REGULAR", 2, 85.0), (2025, "REGULAR", 1, 70.0)]


@pytest.fixture(scope="module")
def cache(spark):
    return spark.createDataFrame([
        (None, "12 OAK ST", "Match", "12 OAK ST, B", 2.0, 2.5), (None, "12 OAK ST", "Match", "12 OAK ST, A", 1.0, 1.5),
        (None, "9 MILL RD", "No_Match", None, None, None), (None, "5 ELM AVE", "Tie", None, None, None),
    ], schemas.GEOCODE_CACHE)


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame([("A", 0.0, 10.0, "46107", 5), ("B", 60.0, -20.0, "", 1), ("C", None, 1.0, "46201", 9),
                                  ("D", 90.0, 0.0, "46107", 2), ("E", 90.0, 5.0, None, 2)],
                                 "permit string, lat double, lon double, zip string, n long")
