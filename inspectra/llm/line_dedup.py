"""Line deduplication against levelled sorted runs of line hashes.

Every batch of documents is merge-joined with the runs of earlier ones. Lines
that no run holds become the batch's own run: their hashes in sorted order, each
with the number of documents and the last document holding it. Runs never share
a line, so merging them takes no counting: once a level has enough runs they
become one of the next level, and a long history stays a handful of runs. Lines
met again are few; they are kept apart and added to the counts at the end.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import SPACES, let, lower_ascii, packed, saved, table, unpacked

MIN_CHARS = 20
MIN_DOCS = 3
FANOUT = 4
BATCHES = 4


def line_key(line: Column) -> Column:
    """The form in which lines are compared: outer white space stripped, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def _keyed_lines(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per line with a key long enough to count, with two hashes of the key."""
    lines = (rows.select(*keep, F.posexplode(F.split("_text", "\n")).alias("_pos", "_line"))
             .withColumn("_key", line_key(F.col("_line"))).where(F.char_length("_key") >= MIN_CHARS))
    return lines.select(*keep, "_pos", F.xxhash64("_key").alias("k1"), F.xxhash64(F.lit(1), F.col("_key")).alias("k2"))


@dataclass
class LineRuns:
    """The runs seen so far, by level. Each run is a Parquet table in the shared checkpoint folder."""

    fanout: int = FANOUT
    levels: list[list[DataFrame]] = field(default_factory=list)
    again: list[DataFrame] = field(default_factory=list)

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Store the line hashes of a batch; a document belongs to one batch only."""
        self.add_lines(_keyed_lines(packed(docs, _id=key, _text=text), "_id"))

    def add_lines(self, lines: DataFrame) -> None:
        """``add`` for lines that have been hashed already."""
        own = (lines.groupBy("k1", "k2", "_id").agg(F.lit(1).alias("one"))
               .groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("_id").alias("last_doc")))
        runs = self._all()
        if runs is None:
            self._store(own, 0)
            return
        known = runs.select("k1", "k2")
        self.again.append(saved(own.join(known, ["k1", "k2"], "left_semi"), "lines-again"))
        self._store(own.join(known, ["k1", "k2"], "left_anti"), 0)

    def _all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionAll, runs) if runs else None

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(run.sortWithinPartitions("k1", "k2"), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._store(reduce(DataFrame.unionAll, full), level + 1)

    def repeated(self, min_docs: int = MIN_DOCS) -> DataFrame | None:
        """Keys found in at least ``min_docs`` documents, with the largest document id holding each."""
        runs = self._all()
        if runs is None or not self.again:
            return runs if runs is None else runs.where(F.col("n_docs") >= min_docs)
        again = (reduce(DataFrame.unionAll, self.again).groupBy("k1", "k2")
                 .agg(F.sum("n_docs").alias("more"), F.max("last_doc").alias("later")))
        return (runs.join(again, ["k1", "k2"], "left")
                .select("k1", "k2", (F.col("n_docs") + F.coalesce("more", F.lit(0))).alias("n_docs"),
                        F.greatest("last_doc", "later").alias("last_doc")).where(F.col("n_docs") >= min_docs))


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    return (packed(docs, _id=key, _text=F.coalesce(F.col(f"`{text}`"), F.lit("")))
            .withColumn("_hash", F.xxhash64("_text")))


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, key: str = "doc_id", text: str = "text",
                        min_docs: int = MIN_DOCS, hashed: DataFrame | None = None) -> DataFrame:
    """``docs`` without the lines that the runs hold for enough documents, but for the last of these.

    ``text`` keeps the other lines joined by a line feed; ``n_lines`` counts the
    lines before and ``n_dropped`` those removed. A null text is one empty line.
    Repeated rows are treated alike. A null id counts as one document that comes
    before all others. ``hashed`` may hold the documents' hashed lines.
    """
    rows = _rows(docs, key, text)
    repeated = runs.repeated(min_docs)
    lines = F.split("_text", "\n")
    if repeated is None:
        return unpacked(rows, **{text: F.col("_text")}, n_lines=F.size(lines).cast("bigint"),
                        n_dropped=F.lit(0).cast("bigint"))
    hashed = _keyed_lines(rows, "_id", "_hash") if hashed is None else hashed
    gone = (hashed.join(repeated, ["k1", "k2"])
            .where(~F.col("_id").eqNullSafe(F.col("last_doc")))
            .groupBy(F.col("_id").alias("g_id"), F.col("_hash").alias("g_hash"))
            .agg(F.collect_set("_pos").alias("_gone")))
    rows = rows.join(gone, F.col("_id").eqNullSafe(F.col("g_id")) & (F.col("_hash") == F.col("g_hash")), "left")
    rest = let(lines, lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_gone")),
        lambda i: F.get(all_lines, i)), "\n"))
    return unpacked(rows, **{text: F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(rest)},
                    n_lines=F.size(lines).cast("bigint"),
                    n_dropped=F.coalesce(F.size("_gone"), F.lit(0)).cast("bigint"))


def dedup_lines(docs: DataFrame, batches: int = BATCHES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``drop_repeated_lines`` for a whole corpus, whose batches enter the runs one after the other."""
    runs = LineRuns()
    hashed = saved(_keyed_lines(_rows(docs, key, text), "_id", "_hash"), "hashed-lines")
    batch = F.pmod(F.xxhash64("_id"), F.lit(batches))
    for i in range(batches):
        runs.add_lines(hashed.where(batch == i))
    return drop_repeated_lines(docs, runs, key, text, hashed=hashed)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and a digest of the text that stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
