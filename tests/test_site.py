"""Published site records, their JSON export and the reconciliation checks."""

import json
import os
import tempfile

from inspectra.operators import publish
from inspectra.plans import site
from inspectra.plans.context import Inspections

from .compare import data_dir


def test_site_records_cover_every_output(spark):
    base = data_dir("odd")
    records = site.publish_site_data(spark, base).toPandas()
    ctx = Inspections(spark, base)
    by_doc = records.groupby("document").size().to_dict()
    assert by_doc["profiles"] == ctx.rollup.count()
    assert by_doc["histories"] == ctx.visits.count()
    assert by_doc["profiles_meta"] == 1
    keys = set(records[records.document == "insights"].key)
    assert keys == {"headline", "yearly", "distribution", "top_violations", "by_zip", "metric_eligible",
                    "clean_now_bad_history", "persistent", "scatter", "coverage", "codes"}
    for rec in records.record:
        json.loads(rec)
    meta = json.loads(records[records.document == "profiles_meta"].record.iloc[0])
    asof = ctx.visits.agg({"inspection_date": "max"}).first()[0]
    assert meta == {"asof": asof.isoformat(), "half_life_years": 2.0}
    dist = [json.loads(r) for r in records[(records.document == "insights") & (records.key == "distribution")].record]
    assert [d["band"] for d in dist] and sum(d["n"] for d in dist) <= ctx.scored.count()
    hist = [json.loads(r) for r in records[records.document == "histories"].record]
    assert all(set(h) == {"p", "i", "d", "t", "s", "v"} for h in hist)
    assert all(h["v"] == sorted(h["v"], key=int) for h in hist)


def test_export_round_trip(spark):
    base = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="site-")
    shards = site.export_site_json(spark, base, out).toPandas()
    records = site.publish_site_data(spark, base).toPandas()
    insight = records.document == "insights"
    records.loc[insight, "document"] = "insights-" + records.key[insight]
    assert set(shards.document) == set(records.document)
    for doc, group in records.groupby("document"):
        lines, size = [], 0
        for folder in shards[shards.document == doc].path:
            for name in sorted(os.listdir(folder)):
                if name.startswith("part-"):
                    with open(os.path.join(folder, name), "rb") as fh:
                        content = fh.read()
                    size += len(content)
                    lines.extend(content.decode().splitlines())
        assert sorted(lines) == sorted(group.record)
        assert shards[shards.document == doc].records.sum() == len(group)
        assert shards[shards.document == doc].bytes.sum() == size

    # Exported again without a change, boundaries included, nothing is written.
    before = sorted(os.listdir(out))
    assert not site.export_site_json(spark, base, out).filter("written").count()
    assert sorted(os.listdir(out)) == before


RECORDS = "document string, key string, item_no long, record string"


def test_only_changed_shards_are_written(spark, scratch, monkeypatch):
    monkeypatch.setattr(publish, "SHARD_RECORDS", 10)
    rows = [("histories", str(p), i, json.dumps({"p": str(p), "i": i})) for p in range(50) for i in (1, 2)]
    rows += [("boundaries", "46107", 1, "{}"), ("insights", "yearly", 2024, '{"year":2024}')]

    def export(changed):
        index = site.write_site_json(spark.createDataFrame(changed, RECORDS), scratch).collect()
        got = sorted(map(tuple, site.read_site_json(spark, scratch).collect()))
        assert got == sorted(("insights-yearly" if d == "insights" else d, r) for d, _, _, r in changed)
        return [r.document for r in index if r.written], len(index)

    written, shards = export(rows)
    assert len(written) == shards > 10
    assert export(rows[::-1]) == ([], shards)                                       # the order of rows does not count
    assert export([*rows, ("histories", "7", 3, '{"p":"7","i":3}')]) == (["histories"], shards)
    assert export(rows[:-1]) == (["histories"], shards - 1)                         # a document without records goes
    folders = sorted(os.listdir(scratch))
    assert export(rows[:-1]) == ([], shards - 1) and sorted(os.listdir(scratch)) == folders
    assert export([]) == ([], 0)


def test_items_of_one_key_are_spread(spark, monkeypatch):
    monkeypatch.setattr(publish, "SHARD_RECORDS", 1000)
    rows = spark.range(20000).selectExpr("'histories' document", "'1' key", "id item_no", "concat(id, '') record")
    sizes = [r["count"] for r in publish.sharded(rows).groupBy("shard").count().collect()]
    assert len(sizes) > 5 and max(sizes) <= 6000


def test_reconcile_checks(spark):
    base = data_dir("odd")
    checks = {r.check: r for r in site.reconcile_checks(spark, base).collect()}
    ctx = Inspections(spark, base)
    n_visits = ctx.visits.count()
    assert checks["score_states_add_up"].passed
    assert checks["history_total_equals_headline"].observed == f"{n_visits} vs {n_visits}"
    too_high = ctx.scored.filter("score >= 101").count()
    assert checks["scores_below_ceiling"].passed == (too_high == 0)
    assert checks["scores_below_ceiling"].observed == str(too_high)
    # Band counts miss exactly the scores outside the nine bands.
    outside = ctx.scored.filter("score >= 101").count()
    assert checks["bands_add_up"].passed == (outside == 0)
    assert checks["code_map_loaded"].passed
