"""Keep the facts table and per-establishment score rollups current as raw rows stream in.

The raw scrape log is read as a stream of appended files. Keeping the first
row (in report order) per permit, date, type and code is a "minimum"
merge, so a batch's rows only need to be merged with the current facts of
the permits they touch; every other permit keeps its rows as they are. No
row is ever dropped for being late: a visit from twenty years ago that
arrives last is merged like any other, and wins its key if it comes first
in report order. There is deliberately no watermark.

Per batch, under ``out_dir``:

* ``facts/v=<batch>/part=<year and bucket>``: the facts of the inspection
  years and permit buckets the batch's rows fall in, with the report order
  ``_ord`` and the line's own name ``_line_name`` kept so later batches can
  merge into them. A deduplication key never spans years or permits, so other
  parts are untouched: one late row rewrites one bucket of its year;
* ``partials/v=<batch>/part=<year>``: additive score statistics per permit
  and year (counts, sums, extremes, latest, time-weighted sums with weights
  doubling every half-life from a fixed reference date, so sums from
  different years add up and the weighted ratio is unchanged);
* ``rollup/v=<batch>/part=<bucket>``: per-permit score rollups, combined
  from partials for touched permits only, in buckets by a permit hash;
* ``manifest/v=<batch>``: the complete snapshot, one row per table and part
  naming the folder that holds it (this batch's for rewritten parts, an
  earlier batch's otherwise).

The manifest is written last and is complete once Spark has written its
``_SUCCESS`` marker; readers take the newest complete one. A batch
replayed after a failure reads the newest manifest *before* its own id and
overwrites its own folders, so restarts neither lose nor repeat a batch.
Batches without a valid row write nothing. A running stream removes the folders
it wrote itself once none of the newest snapshots names them, so disk use stays
level and readers of those snapshots are not disturbed; folders of earlier runs
are left in place.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import cleaning, scoring, visits
from ..sources.tables import parquet_stream

STORED_FACT_COLUMNS = schemas.FACT_COLUMNS + ["_ord", "_line_name"]


def raw_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw scrape log as a stream of its files, with the fixed all-string schema."""
    return parquet_stream(spark, path, schemas.RAW_LOG, files_per_batch)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete snapshots under ``root``, ascending."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def snapshot_folders(spark: SparkSession, out_dir: str, table: str) -> list[int]:
    """Versions of every folder of a table under ``out_dir``, complete or not."""
    _, p, fs = _fs(spark, os.path.join(out_dir, table))
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return [int(name[2:]) for name in names if name.startswith("v=")]


def snapshot_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version:012d}")


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest complete snapshot folder, optionally only among those before a batch id."""
    versions = [v for v in snapshot_versions(spark, root) if before is None or v < before]
    return snapshot_path(root, versions[-1]) if versions else None


def batch_rows(batch: DataFrame, count: int | None = None) -> DataFrame:
    """A batch's raw lines (``count`` of them, if known) as fact candidates: valid, one row per cited code, with ``_ord``.

    Lines are dealt by visit first: a file's rows take many times its size once they are parsed and exploded.
    """
    lines = cleaning.valid_lines(batch).select(*cleaning.LINE_COLUMNS, "_ord").drop("page", "table_no", "feed")
    lines = cleaning.by_visit(lines, batch.count() if count is None else count)
    rows = cleaning.explode_codes(lines).drop("violations")
    return rows.withColumnRenamed("establishment_name", "_line_name")


def merge_facts(previous: DataFrame | None, rows: DataFrame, codes: DataFrame,
                establishments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new stored facts, touched permits) after merging a batch's ``rows`` into ``previous``."""
    touched = rows.select("permit").distinct()
    base_cols = ["permit", "_line_name", "address", "inspection_date", "inspection_type", "food_or_retail",
                 "score", "cited_code", "scrape_date", "source_file", "row_no", "_ord"]
    candidates = rows.select(*base_cols)
    kept = None
    if previous is not None:
        prev_touched = previous.join(touched, "permit", "left_semi").select(*base_cols)
        candidates = candidates.unionByName(prev_touched)
        kept = previous.join(touched, "permit", "left_anti").select(*STORED_FACT_COLUMNS)
    deduped = cleaning.dedup_citations(candidates)
    named = cleaning.canonical_names(deduped.withColumn("establishment_name", F.col("_line_name")), establishments)
    fresh = cleaning.describe_violations(named, codes).select(*STORED_FACT_COLUMNS)
    return (fresh if kept is None else kept.unionByName(fresh)), touched


def rollup_from_partials(partials: DataFrame) -> DataFrame:
    """Per-permit score rollups combined from per-year partials."""
    return partials.groupBy("permit").agg(
        F.sum("n").alias("n"), (F.sum("sum_score") / F.sum("n")).alias("mean"), F.min("worst").alias("worst"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.max("latest_key").alias("_latest"),
        F.try_divide(F.sum("sum_ws"), F.sum("sum_w")).alias("weighted"),
    ).select("permit", "n", "mean", "worst", "first_date", "last_date", F.col("_latest.score").alias("latest"),
             "weighted")


# Per-permit rollups are spread over this many buckets by a hash of the permit,
# the facts of a year over fewer.
BUCKETS = 16
FACT_BUCKETS = 4

# A part of the facts gets a further file for every so many rows of a batch.
FILE_ROWS = 500_000

# A running stream keeps what its newest snapshots name.
KEPT_SNAPSHOTS = 3


def bucket_of(permit: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(permit), F.lit(buckets)).cast("int")


def fact_part(year: Column, permit: Column) -> Column:
    """The part that holds a permit's facts of a year."""
    return year * FACT_BUCKETS + bucket_of(permit, FACT_BUCKETS)


def manifest_root(out_dir: str) -> str:
    return os.path.join(out_dir, "manifest")


def published_versions(spark: SparkSession, out_dir: str) -> list[int]:
    """Batch ids with a complete published snapshot, ascending."""
    return snapshot_versions(spark, manifest_root(out_dir))


def _manifest(spark: SparkSession, out_dir: str, before: int | None = None) -> dict:
    """{(table, part): path} of the newest complete snapshot (before a batch id), or {}."""
    path = latest_snapshot(spark, manifest_root(out_dir), before)
    if path is None:
        return {}
    # One row per table and part (of a year, or a bucket): bounded by those counts, not by the data.
    return {(r.table, r.part): r.path for r in spark.read.parquet(path).collect()}


def _read(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """The Parquet folders together. They are few, so the driver lists them itself rather than by a job."""
    if not paths:
        return None
    setting = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(usual), len(paths))))
    try:
        return spark.read.parquet(*paths)
    finally:
        spark.conf.set(setting, usual)


def _write_parts(df: DataFrame, path: str, part: Column, files: int = 1, parts: int = 1) -> dict[int, str]:
    """Write ``df`` partitioned by ``part``, in up to ``files`` files each; returns {part value: folder}.

    Rows of a part are dealt by their hash, so no task writes all of a crowded one,
    and there are as many tasks as files of the expected ``parts``.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), files * parts if files > 1 else 1)
    (df.withColumn("part", part).repartition(tasks, "part", F.pmod(F.xxhash64(*df.columns), F.lit(files)))
     .write.mode("overwrite").partitionBy("part").parquet(path))
    jvm, p, fs = _fs(spark, path)
    out = {}
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("part="):
                out[int(name.split("=", 1)[1])] = st.getPath().toString()
    return out


def refresh_batch(batch: DataFrame, batch_id: int, out_dir: str, codes: DataFrame,
                  establishments: DataFrame, buckets: int = BUCKETS, anew: bool = False,
                  lines: int | None = None) -> list[str]:
    """Merge one micro-batch of raw rows and publish new facts and rollup snapshots.

    Facts are stored by inspection year and permit bucket. A deduplication key
    never spans these parts, so only those the batch's rows fall in are read,
    merged and rewritten. Per-(permit, year) score partials are recomputed for
    the same years, and the rollups of touched permits are combined from their
    partials of all years, a table far smaller than the facts. The new manifest
    points untouched parts at earlier snapshots' folders and is written last, so
    a snapshot is visible only once all its files exist. With ``anew`` the batch
    is the whole log and earlier snapshots are left out. ``lines`` is about how many
    rows the batch has, where counting them would take long. Returns the folders written.
    """
    if batch.isEmpty():
        return []
    spark = batch.sparkSession
    rows = batch_rows(batch, lines).persist()  # parsed once for all the steps below
    touched = rows.select("permit").distinct()
    of_facts = fact_part(F.year("inspection_date"), F.col("permit"))
    # Distinct parts and permit buckets: bounded by the calendar and the bucket counts.
    sizes = {r["part"]: r["count"] for r in rows.groupBy(of_facts.alias("part")).count().collect()}
    parts = sorted(sizes)
    if not parts:  # page headers and rejected rows only
        rows.unpersist()
        return []
    touched_buckets = sorted(r[0] for r in touched.select(bucket_of(F.col("permit"), buckets)).distinct().collect())
    manifest = {} if anew else _manifest(spark, out_dir, before=batch_id)

    def previous(table, parts):
        return _read(spark, [manifest[(table, x)] for x in parts if (table, x) in manifest])

    merged, _ = merge_facts(previous("facts", parts), rows, codes, establishments)
    new_facts = _write_parts(merged, snapshot_path(os.path.join(out_dir, "facts"), batch_id), of_facts,
                             1 + max(sizes.values()) // FILE_ROWS, len(parts))

    part_facts = _read(spark, list(new_facts.values()))
    years = {part // FACT_BUCKETS for part in parts}
    old_partials = previous("partials", years)
    if old_partials is None:  # no sums to keep: all of these years are summed
        fresh_partials = scoring.yearly_partials(visits.inspection_visits_with_order(part_facts))
    else:
        # Sums change only for the years in which a permit has new rows. Meeting facts by year as well
        # keeps those of an establishment with very many visits out of a single task.
        touched_years = rows.select("permit", F.year("inspection_date").alias("year")).distinct()
        changed = (part_facts.withColumn("year", F.year("inspection_date"))
                   .join(touched_years, ["permit", "year"], "left_semi"))
        kept = old_partials.join(touched_years, ["permit", "year"], "left_anti")
        fresh_partials = kept.select(*scoring.PARTIAL_COLUMNS).unionByName(
            scoring.yearly_partials(visits.inspection_visits_with_order(changed)))
    new_partials = _write_parts(fresh_partials, snapshot_path(os.path.join(out_dir, "partials"), batch_id),
                                F.col("year"))

    other_partials = [p for (t, x), p in manifest.items() if t == "partials" and x not in years]
    # Without any scored visit so far there are no partials to read.
    partials = _read(spark, other_partials + list(new_partials.values()))
    fresh = rollup_from_partials((fresh_partials if partials is None else partials)
                                 .join(touched, "permit", "left_semi"))
    prev_rollup = previous("rollup", touched_buckets)
    if prev_rollup is not None:
        fresh = prev_rollup.join(touched, "permit", "left_anti").select(*scoring.ROLLUP_COLUMNS).unionByName(fresh)
    new_rollup = _write_parts(fresh, snapshot_path(os.path.join(out_dir, "rollup"), batch_id),
                              bucket_of(F.col("permit"), buckets))

    entries = {k: v for k, v in manifest.items()
               if not (k[0] == "facts" and k[1] in parts) and not (k[0] == "partials" and k[1] in years)
               and not (k[0] == "rollup" and k[1] in touched_buckets)}
    written = {(t, x): p for t, new in (("facts", new_facts), ("partials", new_partials), ("rollup", new_rollup))
               for x, p in new.items()}
    entries.update(written)
    spark.createDataFrame([(t, x, p) for (t, x), p in sorted(entries.items())],
                          "table string, part int, path string") \
        .coalesce(1).write.mode("overwrite").parquet(snapshot_path(manifest_root(out_dir), batch_id))
    rows.unpersist()
    return list(written.values())


def remove_superseded(spark: SparkSession, out_dir: str, written: set[str], keep: int = KEPT_SNAPSHOTS) -> None:
    """Delete those of the folders ``written`` in this run that none of the ``keep`` newest snapshots names."""
    manifests = [snapshot_path(manifest_root(out_dir), v) for v in published_versions(spark, out_dir)[-keep:]]
    named = {r.path for r in spark.read.parquet(*manifests).select("path").distinct().collect()} if manifests else written
    for path in sorted(written - named):
        _, p, fs = _fs(spark, path)
        fs.delete(p, True)
        written.discard(path)


def start_refresh(source: DataFrame, out_dir: str, codes: DataFrame, establishments: DataFrame,
                  checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start keeping facts and rollups under ``out_dir`` current with ``source`` (raw log rows)."""
    checkpoint = checkpoint or os.path.join(out_dir, "_checkpoint")
    written: set[str] = set()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new = refresh_batch(batch, batch_id, out_dir, codes, establishments)
        if new:
            written.update(new)
            remove_superseded(batch.sparkSession, out_dir, written)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_facts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The newest complete facts snapshot with the report order ``_ord``, if there is one."""
    facts = _read(spark, [p for (t, _), p in _manifest(spark, out_dir).items() if t == "facts"])
    return None if facts is None else facts.select(*schemas.FACT_COLUMNS, "_ord")


def current_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete facts snapshot, in the published columns."""
    facts = stored_facts(spark, out_dir)
    return spark.createDataFrame([], schemas.FACTS) if facts is None else facts.drop("_ord")


def current_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete rollup snapshot."""
    paths = [p for (t, _), p in _manifest(spark, out_dir).items() if t == "rollup"]
    if not paths:
        return spark.createDataFrame([], "permit string, n bigint, mean double, worst double, first_date date, "
                                         "last_date date, latest double, weighted double")
    return spark.read.parquet(*paths).select(*scoring.ROLLUP_COLUMNS)
