"""Raw CSV intake and published tables round trip through files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from inspectra.session import newest_folder
from inspectra.sources import published
from inspectra.sources.tables import MissingColumnsError

from .compare import data_dir

RAW_HEADER = "0,1,2,3,4,5,6,7,ScrapeDate,Page,Table,SourceFile,Extra\n"


def test_read_raw_csv_positional_and_quoted(spark):
    folder = tempfile.mkdtemp(prefix="raw-csv-")
    with open(os.path.join(folder, "scores.csv"), "w", encoding="utf-8") as fh:
        fh.write(RAW_HEADER)
        fh.write('101,"BLUE FIG, CAFE","12 OAK ST\nSTE 4",2024-03-05,REGULAR,FOOD,92,10 9,2025-01-01,1,2,,x\n')
        fh.write('Permit #,Establishment Name,,Date,,,,,,,,,\n')
        fh.write('102,"RED ""HEN""",,05-Mar-2024,,,0,,2025-01-01,1,2,a.pdf,\n')
    rows = published.read_raw_csv(spark, folder, "live").orderBy("row_no").collect()
    assert [r.permit for r in rows] == ["101", "Permit #", "102"]
    assert rows[0].establishment_name == "BLUE FIG, CAFE" and rows[0].address == "12 OAK ST\nSTE 4"
    assert rows[0].source_file == "scores.csv" and rows[2].source_file == "a.pdf"
    assert rows[2].establishment_name == 'RED "HEN"'
    assert all(r.feed == "live" for r in rows)


def test_read_raw_csv_too_narrow(spark):
    folder = tempfile.mkdtemp(prefix="raw-narrow-")
    with open(os.path.join(folder, "x.csv"), "w") as fh:
        fh.write("a,b,c\n1,2,3\n")
    with pytest.raises(MissingColumnsError):
        published.read_raw_csv(spark, folder, "live")


def test_read_raw_csv_checks_every_file(spark):
    folder = tempfile.mkdtemp(prefix="raw-narrow-")
    for name, text in [("a.csv", RAW_HEADER + "1,2\n"), ("b.csv", '"a,b",c,d\n1,2,3\n')]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    with pytest.raises(MissingColumnsError, match="found 3 in .*b.csv"):
        published.read_raw_csv(spark, folder, "live")


def test_published_facts_have_dates_and_whole_permits(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="facts-csv-"), "facts")
    rows = [("123.0", "2024-01-02"), ("124", None), ("125", "soon")]
    spark.createDataFrame(rows, "`Permit #` string, Date string").write.option("header", "true").csv(path)
    got = published.read_published(spark, path, "facts").collect()
    assert [(r.permit, r.inspection_date.isoformat()) for r in got] == [("123", "2024-01-02")]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_published_round_trip(spark, fmt):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="published-")
    codes = spark.read.parquet(os.path.join(base, "violation_codes.parquet"))
    dims = spark.read.parquet(os.path.join(base, "establishment_dim.parquet"))
    for kind, df in [("codes", codes), ("establishments", dims)]:
        path = os.path.join(out, kind)
        published.write_published(df, path, kind, fmt)
        back = published.read_published(spark, path, kind, fmt)
        cols = [c for _, c, _ in published.PUBLISHED[kind]]
        want = df.select(*[F.col(c).cast("string" if t == "id" else t).alias(c) for _, c, t in published.PUBLISHED[kind]])
        assert back.columns == cols
        got_rows = sorted(map(tuple, back.collect()), key=str)
        want_rows = sorted(map(tuple, want.select(*cols).collect()), key=str)
        assert got_rows == want_rows


def test_absent_cache_is_empty_and_missing_columns_are_null(spark):
    out = tempfile.mkdtemp(prefix="cache-")
    empty = published.read_published(spark, os.path.join(out, "absent"), "cache")
    assert empty.count() == 0 and empty.columns == ["permit", "query", "status", "matched_address", "lat", "lon"]
    old = spark.createDataFrame([("101", "12 OAK ST", "Match")], "`Permit #` string, query string, status string")
    old.write.option("header", "true").csv(os.path.join(out, "old"))
    r = published.read_published(spark, os.path.join(out, "old"), "cache").collect()[0]
    assert (r.permit, r.query, r.status, r.matched_address, r.lat) == ("101", "12 OAK ST", "Match", None, None)


def test_history_is_republished_as_a_whole(spark):
    from inspectra.plans import reports
    base, out = data_dir("odd"), tempfile.mkdtemp(prefix="republished-")
    keys = ["permit", "inspection_date", "inspection_type", "cited_code"]
    first = reports.republish_history(spark, base, out)
    second = reports.republish_history(spark, base, out)
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    assert first.count() == first.select(*keys).distinct().count()
    log = spark.read.parquet(os.path.join(base, "inspection_log.parquet"))
    old = log.filter("feed = 'history'").select("source_file").distinct()
    assert first.filter("scrape_date = '2026-03-01'").join(old, "source_file", "left_semi").isEmpty()
    assert not first.filter("source_file like 'reports/%'").isEmpty()


def test_facts_job_writes_and_reruns_identically(spark):
    from inspectra.plans import facts
    out = tempfile.mkdtemp(prefix="facts-out-")
    first = sorted(map(lambda r: tuple(map(str, r)), facts.raw_to_facts(spark, data_dir("odd"), out).collect()))
    second = sorted(map(lambda r: tuple(map(str, r)), facts.raw_to_facts(spark, data_dir("odd"), out).collect()))
    assert first == second
    facts_dirs = sorted(d for d in os.listdir(out) if d.startswith("facts-"))
    assert len(facts_dirs) == 2                      # the earlier run's output is kept, not deleted
    newest = newest_folder(spark, out, "facts").replace("file:", "")
    assert newest.endswith(facts_dirs[-1])
    assert {d.split("=")[0] for d in os.listdir(newest) if "=" in d} == {"year"}
    rejects = newest_folder(spark, out, "rejects").replace("file:", "")
    reasons = {d.split("=")[1] for d in os.listdir(rejects) if "=" in d}
    assert reasons <= {"header", "bad_permit", "bad_date"} and reasons


def test_facts_job_fails_without_a_required_column(spark):
    from inspectra.plans import facts
    folder = tempfile.mkdtemp(prefix="narrow-log-")
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "inspection_log.parquet")).drop("score")
    log.write.parquet(os.path.join(folder, "inspection_log.parquet"))
    with pytest.raises(MissingColumnsError):
        facts.raw_to_facts(spark, folder, tempfile.mkdtemp(prefix="facts-out-"))


def test_dimension_job_publishes_new_folder(spark):
    from inspectra.plans import facts
    out = os.path.join(tempfile.mkdtemp(prefix="dim-"), "dim")
    a = facts.build_establishments(spark, data_dir("odd"), out).count()
    b = facts.build_establishments(spark, data_dir("odd"), out).count()
    assert a == b == spark.read.parquet(newest_folder(spark, out, "establishments")).count()


def test_jobs_read_published_facts_where_the_session_names_them(spark):
    from inspectra.plans import facts, scores
    base, out = data_dir("odd"), tempfile.mkdtemp(prefix="facts-read-")

    def rollup():
        df = scores.score_rollup(spark, base)
        rows = {r.permit: (r.n, round(r.mean, 6), r.latest, round(r.weighted, 6)) for r in df.collect()}
        return rows, {"inspection_log" in f for f in df.inputFiles()}

    cleaned, sources = rollup()
    assert True in sources
    facts.raw_to_facts(spark, base, out)
    spark.conf.set("inspectra.facts.dir", out)
    try:
        assert rollup() == (cleaned, {False})
    finally:
        spark.conf.unset("inspectra.facts.dir")
