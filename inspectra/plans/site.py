"""Publishing jobs for the static site. Each takes a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, publish
from ..session import fresh_folder, newest_folder, scratch_dir
from .context import Inspections


def publish_site_data(spark: SparkSession, base: str) -> DataFrame:
    """Every published record (profiles, histories, insights, boundaries) as compact JSON."""
    ctx = Inspections(spark, base, materialise=True)
    ctx.store("visits_ord", "rollup")
    return publish.site_records(ctx.visits_ord, ctx.facts, ctx.rollup, ctx.establishments, ctx.codes,
                                ctx.tables.boundary_features, ctx.half_life_days)


SHARDS_PER_TASK = 4  # on average, in a large export

INDEX = "document string, shard long, records long, bytes long, digest string, folder string"


def write_site_json(records: DataFrame, out_dir: str, name: str = "site") -> DataFrame:
    """Write the shards of ``records`` that the last export ``name`` under ``out_dir`` does not hold already.

    Shards are folders of JSON lines, new ones in a new ``name-...`` folder.
    An index, written last, names the folder of every shard, so readers see the
    old export or the new one. Earlier exports are kept. Without a change
    nothing is written. Returns the index, with ``written`` for new shards.
    """
    spark = records.sparkSession
    stored = scratch_dir(spark, "site-records")
    records.write.parquet(stored)
    rows = publish.sharded(spark.read.schema(records.schema).parquet(stored))
    last = newest_folder(spark, out_dir, f"index-{name}")
    old = spark.read.schema(INDEX).parquet(last) if last else spark.createDataFrame([], INDEX)
    folder = fresh_folder(out_dir, name)
    same = ["document", "shard", "records", "bytes", "digest"]
    index = (publish.shard_digests(rows).join(F.broadcast(old), same, "left")
             .select(*same, F.coalesce("folder", F.lit(os.path.basename(folder))).alias("folder"),
                     F.col("folder").isNull().alias("written"))).checkpoint()

    new = index.filter("written").select("document", "shard")
    changed = new.count()
    if changed:
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), changed // SHARDS_PER_TASK)
        (rows.join(F.broadcast(new), ["document", "shard"], "left_semi").repartition(tasks, "document", "shard")
         .sortWithinPartitions("document", "shard", "key", "item_no", "record")
         .select("document", "shard", "record").write.partitionBy("document", "shard").text(folder))
    if last is None or changed or index.count() != old.count():
        index.drop("written").write.parquet(fresh_folder(out_dir, f"index-{name}"))
    return index


def read_site_json(spark: SparkSession, out_dir: str, name: str = "site") -> DataFrame:
    """The records (document, record) of the newest export ``name`` under ``out_dir``."""
    index = spark.read.schema(INDEX).parquet(newest_folder(spark, out_dir, f"index-{name}"))
    folders = [r.folder for r in index.select("folder").distinct().collect()]  # one per export still in use
    if not folders:
        return spark.createDataFrame([], "document string, record string")
    lines = spark.read.option("recursiveFileLookup", "true").text([os.path.join(out_dir, f) for f in folders])
    place = [F.regexp_extract("_metadata.file_path", "/([^/]+)/document=([^/]+)/shard=([0-9]+)/[^/]+$", i) for i in (1, 2, 3)]
    return (lines.select(place[0].alias("folder"), place[1].alias("document"), place[2].cast("long").alias("shard"),
                         F.col("value").alias("record"))
            .join(index, ["folder", "document", "shard"], "left_semi").select("document", "record"))


def export_site_json(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Export the site's JSON documents under ``out_dir``; only shards that changed since the last export are written.

    Returns one row per shard: its document, number, records, size in bytes,
    folder and whether this run wrote it.
    """
    out_dir = out_dir or scratch_dir(spark, "site")
    index = write_site_json(publish_site_data(spark, base), out_dir)
    path = F.format_string("%s/%s/document=%s/shard=%d", F.lit(out_dir.rstrip("/")), "folder", "document", "shard")
    return index.select("document", "shard", "records", "bytes", path.alias("path"), "written")


def reconcile_checks(spark: SparkSession, base: str) -> DataFrame:
    """Audit of the published outputs against each other and the facts."""
    ctx = Inspections(spark, base, materialise=True)
    ctx.store("visits_ord", "rollup")
    return audit.reconcile(ctx.facts, ctx.visits_ord, ctx.rollup, ctx.establishments, ctx.codes)
