"""Streams equal their batch jobs whatever the batch boundaries, and restarts add nothing.

The raw log and the landed files of the odd data folder (nulls, repeated
rows, repeated keys) are split into several files in shuffled row order and
streamed one file per batch.
"""

import hashlib
import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from inspectra.plans.context import Inspections
from inspectra.sources import Tables
from inspectra.streaming import refresh

from .compare import data_dir, diff, rows_of


def _split(path: str, folder: str, parts: int, seed: int) -> list[str]:
    table = pq.read_table(path)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    files = []
    for i, idx in enumerate(np.array_split(order, parts)):
        out = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(pa.array(idx)), out)
        files.append(out)
    return files


def _run_refresh(spark, log_dir, out_dir, codes, dims):
    q = refresh.start_refresh(refresh.raw_log_stream(spark, log_dir, files_per_batch=1), out_dir, codes, dims)
    q.awaitTermination()


def test_refresh_equals_batch_across_batches_and_restarts(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    work = tempfile.mkdtemp(prefix="refresh-")
    staged = os.path.join(work, "staged")
    log_dir = os.path.join(work, "log")
    os.makedirs(staged)
    os.makedirs(log_dir)
    files = _split(t.path("inspection_log"), staged, 5, seed=3)
    out_dir = os.path.join(work, "out")

    # First run sees three files, the restarted run the rest.
    for f in files[:3]:
        shutil.copy(f, log_dir)
    _run_refresh(spark, log_dir, out_dir, t.violation_codes, t.establishment_dim)
    first_versions = refresh.published_versions(spark, out_dir)
    assert len(first_versions) == 3
    for f in files[3:]:
        shutil.copy(f, log_dir)
    _run_refresh(spark, log_dir, out_dir, t.violation_codes, t.establishment_dim)
    versions = refresh.published_versions(spark, out_dir)
    assert len(versions) == 5

    ctx = Inspections(spark, base)
    got = refresh.current_facts(spark, out_dir)
    assert not diff(rows_of(got.toPandas(), got.columns), rows_of(ctx.facts.toPandas(), got.columns))
    roll = refresh.current_rollup(spark, out_dir)
    assert not diff(rows_of(roll.toPandas(), roll.columns), rows_of(ctx.rollup.toPandas(), roll.columns), 1e-9)

    # A restart with no new file publishes nothing.
    _run_refresh(spark, log_dir, out_dir, t.violation_codes, t.establishment_dim)
    assert refresh.published_versions(spark, out_dir) == versions


def test_late_history_row_replaces_later_duplicate(spark):
    """A 2002 visit arriving last still counts, and a live line arriving late wins its key."""
    from inspectra import schemas
    codes = spark.createDataFrame([("9", "A", "Nine"), ("10", "B", "Ten")], "code string, category string, "
                                                                         "explanation string")
    dims = spark.createDataFrame([], schemas.ESTABLISHMENTS)

    def raw(rows):
        return spark.createDataFrame(rows, schemas.RAW_LOG)

    first = raw([("101", "HEN", "1 OAK", "2024-03-05", "REGULAR", "FOOD", "92", "9", "2025-01-01", "", "",
                  "b.csv", "history", 5)])
    late = raw([("101", "HEN HOUSE", "2 OAK", "2024-03-05", "REGULAR", "FOOD", "93", "9 10", "2025-02-01", "",
                 "", "a.csv", "live", 1),
                ("101", "HEN", "1 OAK", "12-Jun-2002", "1", "FOOD", "88", "", "2025-02-01", "", "", "a.csv",
                 "live", 2)])
    merged, _ = refresh.merge_facts(None, refresh.batch_rows(first), codes, dims)
    merged2, _ = refresh.merge_facts(merged, refresh.batch_rows(late), codes, dims)
    got = sorted((r.inspection_date.isoformat(), r.cited_code, r.score, r.establishment_name)
                 for r in merged2.collect())
    assert got == [("2002-06-12", None, 88.0, "HEN"), ("2024-03-05", "10", 93.0, "HEN HOUSE"),
                   ("2024-03-05", "9", 93.0, "HEN HOUSE")]


def test_refresh_takes_any_batch(spark):
    """Header-only and unscored first batches, and a score withdrawn later, equal a full rebuild."""
    from inspectra import schemas
    from inspectra.operators import cleaning, scoring, visits
    codes = spark.createDataFrame([("9", "A", "Nine")], "code string, category string, explanation string")
    dims = spark.createDataFrame([], schemas.ESTABLISHMENTS)

    def row(permit, day, score, feed, n):
        return (permit, "HEN", "1 OAK", day, "1", "FOOD", score, "9", "2025-01-01", "", "", "a.csv", feed, n)

    batches = [[row("Permit #", "Date", "Score", "live", 1)], [row("101", "2024-03-05", None, "history", 2)],
               [row("102", "2024-03-05", "92", "history", 3), row("102", "2023-03-05", "88", "history", 4)],
               [row("102", "2024-03-05", None, "live", 5)]]
    out_dir = os.path.join(tempfile.mkdtemp(prefix="refresh-odd-"), "out")
    seen = []
    for i, rows in enumerate(batches):
        seen += rows
        refresh.refresh_batch(spark.createDataFrame(rows, schemas.RAW_LOG), i, out_dir, codes, dims)
        facts = cleaning.facts_with_order(spark.createDataFrame(seen, schemas.RAW_LOG), codes, dims)
        want = scoring.score_rollup(visits.inspection_visits_with_order(facts), scoring.HALF_LIFE_DAYS,
                                    as_of=F.lit("2024-03-05").cast("date"))
        got = refresh.current_rollup(spark, out_dir)
        assert not diff(rows_of(got.toPandas(), got.columns), rows_of(want.toPandas(), got.columns), 1e-9)
        kept = refresh.current_facts(spark, out_dir)
        assert not diff(rows_of(kept.toPandas(), kept.columns), rows_of(facts.toPandas(), kept.columns))
