"""ZIP checks, score forecasts and the open dataset on made-up rows."""

import datetime as dt
import json
import os

import numpy as np
import pytest

from inspectra.operators import forecasts, publish
from inspectra.plans import facts, scores
from inspectra.sources import published

SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
HOLE = [[1, 1], [1, 3], [3, 3], [3, 1]]  # left open


def _features(spark, *rows):
    return spark.createDataFrame([(i, *r[:3], json.dumps(r[3])) for i, r in enumerate(rows)],
                                 "feature_id long, kind string, basename string, geometry_type string, coordinates string")


def _inside(x, y, ring):
    (x1, y1), (x2, y2) = np.array(ring).T, np.roll(np.array(ring), -1, 0).T
    with np.errstate(divide="ignore", invalid="ignore"):
        return (((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))).sum() % 2 == 1


def _visits(spark, rows):
    return spark.createDataFrame([(p, dt.date.fromisoformat(d), float(s)) for p, d, s in rows],
                                 "permit string, inspection_date date, score double")


def test_forecasts_of_steady_scores(spark):
    rows = [(str(p), f"20{20 + k}-03-01", 70 + 3 * p) for p in range(10) for k in range(7)]
    got = {r.permit: r for r in forecasts.forecast_scores(_visits(spark, rows + [("new", "2025-02-01", 1)])).collect()}
    for p in range(10):
        assert (got[str(p)].n, got[str(p)].actual) == (5, 70 + 3 * p)
        assert got[str(p)].forecast == pytest.approx(70 + 3 * p)
    assert (got["new"].n, got["new"].actual) == (0, 1.0) and got["new"].forecast == pytest.approx(83.5)


def test_forecasts_of_chance_and_later_visits(spark):
    rows = [(str(p), f"20{20 + k}-03-01", 80 + 10 * ((p + k) % 2)) for p in range(10) for k in range(4)]
    got = forecasts.forecast_scores(_visits(spark, rows)).collect()
    assert {round(r.forecast, 9) for r in got} == {85.0}  # every permit's mean is chance
    later = forecasts.forecast_scores(_visits(spark, rows + [("0", "2026-01-01", 1)])).collect()
    assert {(r.permit, r.forecast) for r in later} == {(r.permit, r.forecast) for r in got}
    unknown = forecasts.forecast_scores(_visits(spark, [("1", "2025-01-01", 90), ("1", "2025-01-02", 80)])).collect()
    assert [tuple(r) for r in unknown] == [("1", 0, None, 85.0)]
    assert [r.forecast for r in forecasts.forecast_scores(_visits(spark, [("1", "2024-01-01", 90)])).collect()] == [90.0]


def test_forecasts_beat_the_mean_of_all(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = scores.forecast_scores(spark, base).toPandas()
    visits = scores.inspection_visits(spark, base).where("score > 0 AND inspection_date < '2025-01-01'")
    mean = visits.groupBy().avg("score").first()[0]
    known = got.dropna(subset=["actual"])
    error = ((known.forecast - known.actual) ** 2).mean() ** 0.5
    assert len(known) >= 100 and error <= ((mean - known.actual) ** 2).mean() ** 0.5


def test_dataset_cells_come_back(spark, scratch):
    texts = ["a,b", 'say "hi"', '"', '""', "back\\slash\\", '\\"', "two\nlines", "two\r\nlines", "bare\rreturn", "\n", " spaced ",
             "\ttab", "#1 Café ☕", "", None, "'", "null", ",", '\\",\\', "a\\,b"]
    day = dt.date(2024, 3, 4)
    rows = [(str(i), t, t, day, "REGULAR", t, 92.0, "7", day, t, t, t, t if i else "RISK", t) for i, t in enumerate(texts)]
    cols = ("permit establishment_name address inspection_date inspection_type food_or_retail score cited_code "
            "scrape_date page table_no source_file category explanation").split()
    kinds = {"inspection_date": "date", "scrape_date": "date", "score": "double"}
    df = spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in cols))
    path = os.path.join(scratch, "dataset")
    published.write_published(publish.open_dataset(df), path, "dataset")
    got = {int(r.permit): r for r in published.read_published(spark, path, "dataset").collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.date, r.score, r.violations) == ("2024-03-04", "92.0", "7")
        assert [r.establishment_name, r.address, r.food_or_retail, r.page, r.table_no, r.explanation] == [t or None] * 6, t
    assert len(got) == len(texts)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dataset_holds_the_facts(spark, data_root, scratch, scale):
    base = os.path.join(data_root, scale)
    first, second = (facts.publish_dataset_csv(spark, base, scratch) for _ in range(2))
    assert first.count() == second.count() and first.exceptAll(second).isEmpty()
    want = facts.raw_to_facts(spark, base).selectExpr(
        "permit", "nullif(establishment_name, '')", "address", "string(inspection_date)", "inspection_type", "food_or_retail",
        "string(score)", "cited_code", "string(scrape_date)", "source_file", "category", "explanation")
    got = first.select("permit", "establishment_name", "address", "date", "inspection_type", "food_or_retail", "score",
                       "violations", "scrape_date", "source_file", "category", "explanation")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert first.where("violation_code != violations OR (violation_code IS NULL) != (category IS NULL)").isEmpty()
