"""Collocations: phrases whose parts occur together more often than apart.

A phrase is a pair of overlapping shorter phrases, so longer phrases are counted
by the same step as pairs of words, again and again. The symbols of a step
(words, then frequent pairs, and so on) are ranked by frequency. Pairs of the
leading ranks lie in square tiles; a well filled tile is counted by direct
address in a dense array, everything else as sorted coordinates. Only pairs of
frequent symbols are counted, since no phrase is more frequent than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .bitmaps import among, key_bitmap
from .common import lower_ascii, saved, table
from .words import hashed_words, mix, pieces

MARKS = ".,;:!?\n\x0b\f\r"  # no phrase goes across these
GAPS = r"[.,;:!?\x09-\x0D ]+"
TILE = 1 << 10
RANKED = 1 << 14  # symbols of a step that have a place in the tiles
FILLED = TILE * TILE // 16  # pairs from which a tile is counted in a dense array
BUFFER = 2_000_000  # pairs counted together in a task


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The key of a phrase from those of its parts without the last and without the first word."""
    return mix(first * np.uint64(0xD6E8FEB86659FD93) + second)


def tile_counts(a: np.ndarray, b: np.ndarray, keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs (a, b) and how often each occurs; ``keys`` are sorted and have these ranks."""
    by_rank = keys[np.argsort(ranks)]

    def rank(own: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        return np.where(keys[at] == own, ranks[at], -1)

    rows, columns = (rank(a), rank(b)) if len(keys) else (np.full(len(a), -1), np.full(len(b), -1))
    side = RANKED // TILE
    tile = np.where((rows >= 0) & (columns >= 0), rows // TILE * side + columns // TILE, side * side)
    out = []
    filled = np.flatnonzero(np.bincount(tile, minlength=side * side)[:side * side] >= FILLED)
    for t in filled:
        own = tile == t
        n = np.bincount(rows[own] % TILE * TILE + columns[own] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(n)
        out.append((by_rank[t // side * TILE + cell // TILE], by_rank[t % side * TILE + cell % TILE], n[cell]))
    rest = ~np.isin(tile, filled)
    a, b = a[rest], b[rest]
    _, at, n = np.unique(joined(a, b), return_index=True, return_counts=True)
    return tuple(map(np.concatenate, zip(*out, (a[at], b[at], n))))


def _symbols(words: np.ndarray, bounds: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """Keys of words that differ between languages."""
    return mix(words ^ np.repeat(langs, np.diff(bounds)))


def frequent_words(texts: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Frequent words (key, lang, phrase, last, n, heads, tails) and the number of words ``n`` of each language."""
    words = saved(texts.select("lang", F.explode(F.split(lower_ascii(F.col("text")), GAPS)).alias("phrase"))
                  .where("phrase != ''").groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("n")), "words")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_numpy().view(np.uint64)
            keys = [_symbols(own, bounds, langs[first:first + len(bounds) - 1])
                    for first, own, bounds in hashed_words(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64) if keys else [], pa.int64()), *batch.columns[1:]],
                ["key", "lang", "phrase", "n"])

    frequent = (words.where(F.col("n") >= min_count).select(F.xxhash64("lang"), "lang", "phrase", "n")
                .mapInArrow(keyed, "key bigint, lang string, phrase string, n bigint"))
    return (saved(frequent.select("*", F.col("phrase").alias("last"), F.array("n").alias("heads"),
                                  F.array("n").alias("tails")), "phrases-1"),
            words.groupBy("lang").agg(F.sum("n").alias("words")))


def longer_phrases(texts: DataFrame, shorter: DataFrame, size: int, min_count: int) -> DataFrame:
    """The frequent phrases of ``size`` words, made of two ``shorter`` ones each.

    ``heads`` holds the counts of a phrase's first word, first two words and so
    on, ``tails`` those of its last word, last two words and so on.
    """
    ranked = shorter.orderBy(F.desc("n"), "key").limit(RANKED).select("key").toPandas()["key"].to_numpy(np.int64)
    order = np.argsort(ranked.view(np.uint64))
    shared = texts.sparkSession.sparkContext.broadcast(  # of fixed size
        (key_bitmap(shorter), ranked.view(np.uint64)[order], order))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, keys, ranks = shared.value
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            a, b, n = tile_counts(*map(np.concatenate, zip(*held)), keys, ranks)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(n)],
                                              ["a", "b", "n"])

        for batch in batches:
            parts, of = pieces(batch.column(1), MARKS)
            langs = batch.column(0).to_numpy().view(np.uint64)[of]
            for first, words, bounds in hashed_words(parts):
                grams = _symbols(words, bounds, langs[first:first + len(bounds) - 1])
                for _ in range(size - 2):
                    grams = joined(grams[:-1], grams[1:])
                at = np.flatnonzero(np.arange(len(words)) + size <= np.repeat(bounds[1:], np.diff(bounds)))
                frequent = among(bits, grams)
                at = at[frequent[at] & frequent[at + 1]]
                held.append((grams[at], grams[at + 1]))
                if sum(len(a) for a, _ in held) >= BUFFER:
                    yield counted()
        if held:
            yield counted()

    @F.pandas_udf("bigint")
    def key(a, b):
        return a.__class__(joined(a.to_numpy(np.int64).view(np.uint64), b.to_numpy(np.int64).view(np.uint64))
                           .view(np.int64))

    pairs = (texts.select(F.xxhash64("lang"), "text").mapInArrow(count, "a bigint, b bigint, n bigint")
             .groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    begin = shorter.select(F.col("key").alias("a"), "lang", "phrase", "heads")
    end = shorter.select(F.col("key").alias("b"), "last", "tails")
    return saved(pairs.join(begin, "a").join(end, "b").select(
        key("a", "b").alias("key"), "a", "b", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n",
        F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails")),
        f"phrases-{size}")


def _weakest_cut(size: int):
    """The cut of a phrase that gives the lowest score, as (score, words before it, l, r); exact at any count."""
    cuts = []
    for k in range(1, size):
        l, r = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(size - k - 1))
        cuts.append(F.struct(F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * F.col("n").cast("decimal(19,0)"),
                                             l.cast("decimal(19,0)") + r).alias("score"),
                             F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, covered: int = 80, top: int = 2000,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """Each language's best phrases of two words and more: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they
    hold together least, ``n`` all words of the language; the score is 2a / (l + r)
    in millionths. A phrase goes if a longer one that contains it reaches
    ``covered`` percent of its count. Null texts are empty, and a null language
    is ``und``. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    shorter, totals = frequent_words(texts, min_count)
    levels = []
    for size in range(2, longest + 1):
        shorter = longer_phrases(texts, shorter, size, min_count)
        levels.append(shorter)
    found = None
    for size, own in enumerate(levels, 2):
        if size < longest:  # a phrase of two more words covers one only if the phrase between them does
            around = (levels[size - 1].select(F.explode(F.array("a", "b")).alias("key"), "n")
                      .groupBy("key").agg(F.max("n").alias("around")))
            own = own.join(around, "key", "left").where(
                F.col("around").isNull() | (100 * F.col("around") < covered * F.col("n")))
        own = own.withColumn("cut", _weakest_cut(size)).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
                                                               "cut.score")
        found = own if found is None else found.unionByName(own)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two to four words of every language."""
    return collocations(table(spark, folder, "documents").select("lang", "text"))
