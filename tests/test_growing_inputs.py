"""Published facts and snapshots while the log and the landed reports grow; a reputation known at past dates."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inspectra import schemas
from inspectra.operators import scoring
from inspectra.plans import facts
from inspectra.streaming import refresh

VISITS = "permit string, inspection_date date, score double, _ord int"


def backtest(spark, rows, **options):
    visits = spark.createDataFrame([(p, d, s, i) for i, (p, d, s) in enumerate(rows)],
                                   "permit string, day string, score double, _ord int")
    visits = visits.select("permit", F.to_date("day").alias("inspection_date"), "score", "_ord")
    return {(r.year, r.permit): r for r in scoring.reputation_backtest(visits, **options).collect()}


def test_reputation_at_past_dates(spark):
    rows = [("1", "2020-01-01", 80.0), ("1", "2020-01-01", 90.0), ("1", "2021-12-31", 100.0), ("1", "2022-06-01", 70.0),
            ("1", "2022-07-01", 0.0), ("1", "2024-01-01", 60.0), ("2", "2020-05-05", None), ("2", "2021-05-05", 95.0)]
    got = backtest(spark, rows, half_life_days=730, min_n=2)
    assert set(got) == {(2020, "1"), (2021, "1"), (2022, "1"), (2024, "1")}
    assert [(r.n, r.latest, r.next_n, r.next_mean) for _, r in sorted(got.items())] == [
        (2, 90.0, 1, 100.0), (3, 100.0, 1, 70.0), (4, 70.0, 0, None), (5, 60.0, 0, None)]
    assert got[2020, "1"].weighted == pytest.approx(85)
    assert got[2021, "1"].weighted == pytest.approx((170 * 0.5 + 100) / 2)  # two years apart: half the weight
    # Later visits change nothing that was known before.
    before = backtest(spark, rows[:3], half_life_days=730, min_n=2)
    for key, row in before.items():
        assert (row.n, row.latest) == (got[key].n, got[key].latest) and row.weighted == pytest.approx(got[key].weighted)


def grown_folder(work, base):
    """A copy of the data folder whose log is a folder of files, to which more can be added."""
    for name in os.listdir(base):
        if name != "inspection_log.parquet":
            os.symlink(os.path.join(base, name), os.path.join(work, name))
    log = pq.read_table(os.path.join(base, "inspection_log.parquet"))
    os.makedirs(os.path.join(work, "inspection_log.parquet"))

    def add(name, start, stop):
        pq.write_table(log.slice(start, stop - start), os.path.join(work, "inspection_log.parquet", name))

    return log.num_rows, add


def log_rows(spark, *rows):
    return spark.createDataFrame([(p, "HEN", "1 OAK", day, "1", "FOOD", "90", "9", "2025-01-01", "", "", "a.csv", "live", n)
                                  for n, (p, day) in enumerate(rows)], schemas.RAW_LOG)


def test_a_late_row_rewrites_one_part_and_old_folders_go(spark):
    codes = spark.createDataFrame([("9", "A", "Nine")], schemas.VIOLATION_CODES)
    dims = spark.createDataFrame([], schemas.ESTABLISHMENTS)
    out = os.path.join(tempfile.mkdtemp(prefix="parts-"), "out")
    days = [f"{y}-03-05" for y in range(2015, 2025)]
    written = set(refresh.refresh_batch(log_rows(spark, *[(str(p), d) for p in range(30) for d in days]), 0, out, codes, dims))
    held = len(written)
    for i in range(1, 8):
        new = refresh.refresh_batch(log_rows(spark, ("7", f"2016-04-{i:02d}")), i, out, codes, dims)
        assert sorted(p.split("/")[-3] for p in new) == ["facts", "partials", "rollup"]
        written.update(new)
        refresh.remove_superseded(spark, out, written)
        assert refresh.current_facts(spark, out).count() == 300 + i
    assert len(written) <= held + 3 * refresh.KEPT_SNAPSHOTS
    on_disk = {os.path.join(d, x) for d, folders, _ in os.walk(out) for x in folders if x.startswith("part=")}
    assert on_disk == {p.removeprefix("file:") for p in written}
