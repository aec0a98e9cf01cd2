"""Tasks keep their size while tables grow: there are more of them instead."""

import pytest

from inspectra import schemas
from inspectra.operators import cleaning, publish
from inspectra.streaming import refresh


@pytest.fixture()
def log(spark, monkeypatch):
    """400 report lines, of which a task takes 10."""
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 10)
    line = {"permit": "100", "inspection_type": "REGULAR", "score": "90", "violations": "1, 2", "feed": "live",
            "scrape_date": "2025-01-01", "source_file": "a.csv"}
    rows = [line | {"inspection_date": f"20{i // 28 + 10}-01-{i % 28 + 1:02d}", "row_no": i} for i in range(400)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.RAW_LOG.fields) for r in rows], schemas.RAW_LOG)


def test_facts_take_more_tasks_for_more_lines(spark, log):
    codes = spark.createDataFrame([("1", "a", "b")], "code string, category string, explanation string")
    names = spark.createDataFrame([("100", "CAFE")], "permit string, establishment_name string")
    facts = cleaning.facts_with_order(log, codes, names)
    assert facts.rdd.getNumPartitions() == 40
    assert facts.count() == 800


def test_streamed_rows_take_more_tasks_for_more_lines(log):
    rows = refresh.batch_rows(log)
    assert rows.rdd.getNumPartitions() == 40
    assert rows.count() == 800


def test_records_of_a_document_stay_apart(spark):
    records = spark.range(0, 900, 1, 9).selectExpr("'histories' document", "cast(id as string) key", "id item_no",
                                                   "'{}' record")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        assert publish.sharded(records).rdd.getNumPartitions() == 9
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
