"""Free-text search on a few hand-made profiles."""

import datetime as dt

from inspectra.operators import searching

# permit, name, address, zip, n, latest, weighted, last date
PROFILES = [
    ("1", "Zebra Café", "1 OAK ST", "46107", 12, 90.0, 95.0, dt.date(2024, 1, 1)),
    ("2", "apple deli", "2 OAK ST", "46101", 30, None, 91.0, None),
    ("3", "éclair bar", "3 MILL RD", "46107", 12, 99.0, 92.0, dt.date(2025, 1, 1)),
    ("4", "Apple Deli", "4 MILL RD", "", 3, 80.0, 70.0, dt.date(2023, 1, 1)),
]
SCHEMA = ("permit string, establishment_name string, address string, zip string, n long, latest double, "
          "weighted double, last_date date")


def _answers(spark, requests, search=searching.search_profiles, **options):
    asked = spark.createDataFrame(requests, "request_id long, text string, preset string, zip string")
    got = {}
    for r in search(asked, spark.createDataFrame(PROFILES, SCHEMA), **options).orderBy("rank").collect():
        key = r.request_id if search is searching.search_profiles else (r.request_id, r.sort_key)
        got.setdefault(key, [r.total]).append(r.permit)
    return got


def test_presets_zips_blank_text_and_ties(spark):
    assert _answers(spark, [
        (1, None, "all", None), (2, "  ", "gap", None), (3, "", "low", None), (4, "", "all", "46107"),
        (5, "oak st", "all", None), (6, "OAK oak", "all", "46107"), (7, "CAFÉ", "all", None),
        (8, "cafe", "all", None), (9, "46107", "low", None), (10, "i", "gap", None), (11, None, "all", None),
    ]) == {
        1: [4, "2", "1", "3", "4"], 2: [3, "3", "1", "2"], 3: [3, "2", "3", "1"], 4: [2, "1", "3"],
        5: [2, "2", "1"], 6: [1, "1"], 7: [1, "1"], 9: [2, "3", "1"], 10: [2, "3", "2"], 11: [4, "2", "1", "3", "4"]}


def test_limit_keeps_the_total(spark):
    assert _answers(spark, [(1, "", "all", None)], limit=2) == {1: [4, "2", "1"]}


def test_sort_keys_and_reverse(spark):
    rising = _answers(spark, [(1, "", "all", None)], searching.sorted_search)
    assert rising == {
        (1, "name"): [4, "2", "4", "3", "1"], (1, "zip"): [4, "4", "2", "1", "3"], (1, "n"): [4, "2", "1", "3", "4"],
        (1, "latest"): [4, "3", "1", "4", "2"], (1, "weighted"): [4, "1", "3", "2", "4"],
        (1, "gap"): [4, "4", "3", "1", "2"], (1, "last_date"): [4, "3", "1", "4", "2"]}
    falling = _answers(spark, [(1, "", "all", None)], searching.sorted_search, reverse=True)
    assert falling[(1, "name")] == [4, "1", "3", "4", "2"]
    assert falling[(1, "latest")] == [4, "4", "1", "3", "2"]  # NULL stays last


def test_pairs_of_searches_and_profiles_are_not_dealt_by_permit(spark):
    asked = spark.createDataFrame([(1, "oak st", "all", None)], "request_id long, text string, preset string, zip string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with profiles too large for every task
    try:
        found = searching.matches(searching.distinct_searches(asked), spark.createDataFrame(PROFILES, SCHEMA))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(_piece" in plan and "hashpartitioning(permit" not in plan
        assert {r.permit for r in found.collect()} == {"1", "2"}
    finally:
        spark.conf.set(setting, usual)
