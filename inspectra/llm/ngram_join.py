"""Near copies by the Jaccard similarity of word n-grams, as a blocked sparse matrix product.

The product of the document by n-gram incidence matrix with its transpose holds
every overlap. Only blocks that can reach the similarity are multiplied: two
sets that are alike enough share some of their first n-grams in any common
order, so documents are first gathered by these. Rare n-grams of rare
words come first: unrelated texts hardly ever share one. Inside a block
overlaps are accumulated column by column, and a pair counts as linked when its
overlap reaches the bound that follows from the two sizes. Equal sets are one
row of the matrix, and blocks return a spanning forest and link counts rather
than pairs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import packed, saved, table, unpacked
from .components import components, sharing_components
from .words import hashed_words, mix

WORD_COUNTERS = 1 << 20  # of the frequencies that order the n-grams
GRAM_COUNTERS = 1 << 24
MEMBER_BITS = 1 << 25  # of the bitmap that picks the texts to multiply
BLOCK_ROWS = 1024
BLOCK_GRAMS = 1 << 20
CELLS = 256  # in which equally large sets of a component are counted
FEW_HOLDERS = 32  # sets holding an n-gram, up to which they are paired one by one in large components
DENSE = 64  # documents holding an n-gram, from which its column is multiplied as a dense one


def _gram_sets(texts: pa.Array, words: int, counts: tuple[np.ndarray, np.ndarray] | None = None
               ) -> Iterator[tuple[np.ndarray, ...]]:
    """Each text's sorted distinct n-gram hashes; a shorter text is one n-gram, an empty one none.

    With the estimated counts comes a number for each n-gram that is small for rare ones.
    """
    for _, hashes, bounds in hashed_words(texts):
        grams = hashes[:max(len(hashes) - words + 1, 0)].copy()
        for k in range(1, words):
            grams = mix(grams * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + len(grams)])
        if counts is not None:
            each = counts[0][_cell(hashes, WORD_COUNTERS)]
            common = words * np.log2(counts[1][_cell(grams, GRAM_COUNTERS)] + 1.0)
            common += sum(each[k:k + len(grams)] for k in range(words))
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if stop - start >= words:
                own, at = np.unique(grams[start:stop - words + 1], return_index=True)
                yield (own,) if counts is None else (own, common[start:stop - words + 1][at])
            elif stop > start:
                short = np.uint64(stop - start)
                for h in hashes[start:stop]:
                    short = mix(np.array([short]) * np.uint64(0xA0761D6478BD642F) + h)[0]
                yield np.array([short]), np.zeros(1)
            else:
                yield np.empty(0, np.uint64), np.empty(0)


def _cell(hashes: np.ndarray, cells: int) -> np.ndarray:
    return (hashes & np.uint64(cells - 1)).astype(np.int64)


def _digest(grams: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that stand for a set of n-grams."""
    with np.errstate(over="ignore"):
        return (int(mix(grams).sum(dtype=np.uint64).astype(np.int64)),
                int(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64)))


def frequencies(docs: DataFrame, words: int, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Estimated frequencies of words (as logarithms) and n-grams (up to 255), by some bits of their hash.

    All documents are counted, in tables of fixed size. They only order the
    n-grams, so an estimate costs time at worst, never a link.
    """
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, total = np.zeros(WORD_COUNTERS, np.uint32), np.zeros(GRAM_COUNTERS, np.uint8)
        for batch in batches:
            for _, hashes, _ in hashed_words(batch.column(0)):
                single += np.bincount(_cell(hashes, WORD_COUNTERS), minlength=WORD_COUNTERS).astype(np.uint32)
            for grams, *_ in _gram_sets(batch.column(0), words):
                cells = _cell(grams, GRAM_COUNTERS)
                total[cells] += total[cells] < 255
        pieces = [zlib.compress(w.tobytes() + g.tobytes(), 1)
                  for w, g in zip(np.split(single, parts), np.split(total, parts))]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(pieces, pa.binary())],
                                         ["part", "counts"])

    cut = 4 * WORD_COUNTERS // parts

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        single, total = np.zeros(cut // 4), np.zeros(GRAM_COUNTERS // parts, np.int64)
        for packed_counts in rows["counts"]:
            both = zlib.decompress(packed_counts)
            single += np.frombuffer(both[:cut], np.uint32)
            total += np.frombuffer(both[cut:], np.uint8)
        both = np.log2(single + 1).astype("<f4").tobytes() + np.minimum(total, 255).astype(np.uint8).tobytes()
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "counts": [both]})

    rows = (docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "part int, counts binary")
            .groupBy("part").applyInPandas(add, "part int, counts binary").orderBy("part").collect())  # of fixed size
    if not rows:
        return np.zeros(WORD_COUNTERS, np.float32), np.zeros(GRAM_COUNTERS, np.uint8)
    return (np.concatenate([np.frombuffer(r["counts"][:cut], "<f4") for r in rows]),
            np.concatenate([np.frombuffer(r["counts"][cut:], np.uint8) for r in rows]))


def _least(percent: int) -> int:
    """How many of their first n-grams similar sets share at least: four, or what the smallest such sets have."""
    smallest = -(-percent // (100 - percent)) if percent < 100 else 4
    return min(4, -(-smallest * percent // 100))


def gram_rows(docs: DataFrame, words: int, percent: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, hash of the text, node (a digest of its set), a second digest, size n and first n-grams.

    A set of size n can only be ``percent`` alike to one that shares k of its
    first n - ceil(n * percent / 100) + k n-grams. Sets too small for any other
    set to be that close have none.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(frequencies(docs, words, text))  # of fixed size

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, least = broadcast.value, _least(percent)
        for batch in batches:
            digests, sizes, first = [], [], []
            for grams, order in _gram_sets(batch.column(1), words, counts):
                n = len(grams)
                digests.append(_digest(grams))
                sizes.append(n)
                if n * (100 - percent) >= percent:
                    first.append(grams[np.argsort(order, kind="stable")[:n - -(-n * percent // 100) + least]].view(np.int64))
                else:
                    first.append(np.empty(0, np.int64))
            node, other = np.array(digests, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(node), pa.array(other), pa.array(sizes, pa.int64()),
                 pa.array(first, pa.list_(pa.int64()))], ["id", "text_hash", "node", "other", "n", "first"])

    source = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"),
                         F.xxhash64(F.col(f"`{text}`")).alias("text_hash"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(rows, f"id {kind}, text_hash bigint, node bigint, other bigint, n bigint, "
                                   "first array<bigint>")


def _gram_texts(docs: DataFrame, members: DataFrame, words: int, text: str) -> DataFrame:
    """(node, grams) of at least the sets whose node is among ``members``, one row for each set.

    A bitmap of fixed size tells which sets may be, so the other texts stay where
    they are. Copies of a text are dropped where they are read, then between tasks.
    """
    bit = F.pmod(F.col("node"), F.lit(MEMBER_BITS)) + 1  # bitmap positions count from 1
    parts = members.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bitmap = np.zeros(MEMBER_BITS // 8, np.uint8)
    for part in parts:
        bits = np.frombuffer(part["bits"], np.uint8)
        bitmap[(part["part"] - 1) * len(bits):][:len(bits)] = bits
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {}
            for own, *_ in _gram_sets(batch.column(0), words):
                node = _digest(own)[0]
                at = node % MEMBER_BITS
                if node not in made and shared.value[at // 8] >> (at % 8) & 1:
                    made[node] = own.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(list(made), pa.int64()),
                                              pa.array(list(made.values()), pa.binary())], ["node", "grams"])

    return (docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(grams, "node bigint, grams binary")
            .groupBy("node").agg(F.first("grams").alias("grams")))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The matrix of overlap sizes, from the product of the incidence matrix with its transpose."""
    m = len(sets)
    row = np.repeat(np.arange(m), [len(s) for s in sets])
    grams, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((row, column))
    row, start = row[order], np.r_[0, np.cumsum(held)[:-1]]
    total = np.zeros(m * m, np.int64)
    for size in np.unique(held[(held > 1) & (held <= DENSE)]):
        rows = row[start[held == size][:, None] + np.arange(size)]
        a, b = np.triu_indices(size, 1)
        for at in range(0, len(rows), step := max(1, (1 << 21) // len(a))):
            part = rows[at:at + step]
            total += np.bincount((part[:, a] * m + part[:, b]).ravel(), minlength=m * m)
    total = total.reshape(m, m)
    total = total + total.T
    common = np.flatnonzero(held > DENSE)
    for at in range(0, len(common), 2048):
        part = common[at:at + 2048]
        incidence = np.zeros((m, len(part)), np.float32)
        for k, c in enumerate(part):
            incidence[row[start[c]:start[c] + held[c]], k] = 1
        total += (incidence @ incidence.T).astype(np.int64)
    return total


def _candidates(holders: DataFrame, least: int) -> DataFrame:
    """(node, component) from rows (node, size, held): similar sets are in one component.

    The more texts there are, the more of them are chained together by n-grams
    that they share by chance. Components too large for one block are therefore
    taken apart: there, two sets belong together when they share ``least``
    n-grams, or one that more than ``FEW_HOLDERS`` sets hold.
    """
    near = sharing_components(holders.select("node", "held"))
    large = saved(near.groupBy("component").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > BLOCK_ROWS)
                  .select("component"), "large-components")
    if large.isEmpty():
        return near
    own = holders.join(near.join(large, "component").select("node"), "node")
    own = saved(own.join(own.groupBy("held").agg((F.count(F.lit(1)) <= FEW_HOLDERS).alias("few")), "held"), "chained")
    few = own.where("few").select("held", "size", F.col("node").alias("a"))
    pairs = (few.join(few.select("held", F.col("a").alias("b")), "held").where("a < b")
             .groupBy("a", "b", "size").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= least)
             .select(F.explode(F.array("a", "b")).alias("node"), F.xxhash64("a", "b").alias("held")))
    apart = sharing_components(saved(pairs.unionByName(own.where("not few").select("node", "held")), "paired"))
    return near.join(large, "component", "left_anti").select("node", "component").unionByName(apart)


def _blocked(members: DataFrame) -> DataFrame:
    """``members`` with ``block``, their place in runs of bounded size by ascending n within a component.

    The running totals are taken over counts per size and hash bucket first, so
    that no task orders all sets of a large component.
    """
    rows = members.withColumn("cell", F.pmod(F.xxhash64("node"), F.lit(CELLS)))
    upto = Window.partitionBy("component").orderBy("n", "cell").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("component", "n", "cell").agg(F.count(F.lit(1)).alias("sets"))
              .withColumns({"sets_before": F.coalesce(F.sum("sets").over(upto), F.lit(0)),
                            "grams_before": F.coalesce(F.sum(F.col("sets") * F.col("n")).over(upto), F.lit(0))})
              .drop("sets"))
    place = F.row_number().over(Window.partitionBy("component", "n", "cell").orderBy("node"))
    return (rows.withColumn("place", place).join(before, ["component", "n", "cell"])
            .withColumn("block", F.floor((F.col("grams_before") + F.col("place") * F.col("n")) / BLOCK_GRAMS)
                        + F.floor((F.col("sets_before") + F.col("place")) / BLOCK_ROWS))
            .drop("cell", "place", "sets_before", "grams_before"))


def _product(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links inside one block, or between two: each linked node with its tree's root and its number of links."""
    rows = rows.drop_duplicates("node")
    n, node = rows["n"].to_numpy(), rows["node"].to_numpy()
    overlap = overlaps([np.frombuffer(g, np.uint64) for g in rows["grams"]])
    linked = (100 + percent) * overlap >= percent * (n[:, None] + n[None, :])  # |a & b| >= percent of |a | b|
    np.fill_diagonal(linked, False)
    if (rows["low"] != rows["high"]).any():
        side = (rows["block"] == rows["low"]).to_numpy()
        linked &= side[:, None] != side[None, :]
    root = np.arange(len(node))
    while True:
        near = np.minimum(root, np.where(linked, root[None, :], len(node)).min(1, initial=len(node)))
        near = near[near]
        if (near == root).all():
            break
        root = near
    some = linked.any(1)
    return pd.DataFrame({"a": node[some], "b": node[root[some]], "links": (linked @ rows["copies"].to_numpy())[some]})


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Per document its ``id``, ``n_shingles``, ``component_id``, ``n_links`` and ``text_hash``.

    Two documents link when the sets of their word n-grams overlap by at least
    ``percent`` of their union; a component is named by the smallest id that
    links reach. A text with fewer words than ``words`` is one n-gram; null and
    blank texts have none and link with nothing. Repeated rows link with each
    other. Null ids take part and never name a component that has another id.
    """
    rows = saved(gram_rows(docs, words, percent, key, text), "gram-rows")
    sets = saved(rows.where("n > 0").groupBy("node", "other", "n").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("first").alias("first")), "gram-sets")

    # Sets that share a first n-gram come together, where their sizes lie in one class or in neighbouring ones.
    ends = (F.min("node").alias("b"), F.max("node").alias("top"))
    first = sets.select("node", "n", F.explode("first").alias("gram"))
    matched = saved(first.join(first.groupBy("gram").agg(*ends).where("b < top"), "gram").select("gram", "node", "n"),
                    "shared-grams")
    size = F.floor(F.log(F.col("n").cast("double")) / (math.log(100 / min(percent, 99)) * (1 + 1e-9)))
    matched = matched.withColumn("size", F.explode(F.array(size, size - 1)))
    shared = matched.groupBy("gram", "size").agg(*ends).where("b < top").select("gram", "size")
    matched = matched.join(shared, ["gram", "size"])
    enough = matched.groupBy("node", "size").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= _least(percent))
    matched = matched.join(enough, ["node", "size"]).select("node", "size", F.xxhash64("gram", "size").alias("held"))
    shared = matched.groupBy("held").agg(*ends).where("b < top").select("held")
    near = _candidates(saved(matched.join(shared, "held"), "shared-grams"), _least(percent))
    members = saved(sets.drop("first", "other").join(near, "node"), "members")

    # Blocks of bounded size; sizes within a component ascend, so far apart blocks cannot link.
    placed = _blocked(members)
    blocks = saved(placed.groupBy("component", "block").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.sum("n").alias("grams"),
        F.count(F.lit(1)).alias("size")), "blocks")
    total = blocks.agg(F.sum("grams"), F.sum("size")).first()
    groups = 1 + max((total[0] or 0) // BLOCK_GRAMS, (total[1] or 0) // BLOCK_ROWS)
    alone = blocks.groupBy("component").agg((F.count(F.lit(1)) == 1).alias("alone"))
    high = blocks.select("component", F.col("block").alias("high"), F.col("least").alias("high_least"))
    pairs = (blocks.join(high, "component").join(alone, "component")
             .where((F.col("block") <= F.col("high"))
                    & ((F.col("block") == F.col("high")) | (100 * F.col("most") >= percent * F.col("high_least"))))
             .select("component", F.col("block").alias("low"), "high", "alone")
             .withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
             # Small components share a block: other documents' sets cannot link, by their first n-grams.
             .withColumn("task", F.when(F.col("alone"), F.pmod(F.xxhash64("component"), F.lit(groups)))
                         .otherwise(F.xxhash64("component", "low", "high"))))

    texts = _gram_texts(docs, members, words, text)
    links = saved(
        placed.join(pairs, ["component", "block"]).join(texts, "node")
        .select("task", "alone", "low", "high", "block", "node", "n", "copies", "grams")
        .groupBy("task", "alone", "low", "high").applyInPandas(
            lambda own: _product(own, percent), "a bigint, b bigint, links bigint"), "links")

    linked = components(links.where("a != b").select("a", "b"))
    ids = sets.select("node", "id", "copies")
    names = linked.join(ids, "node").groupBy("component").agg(F.min("id").alias("name"))
    classes = (ids.join(linked, "node", "left").join(names, "component", "left")
               .join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others")), "node", "left")
               .select("node", F.coalesce("name", "id").alias("component_id"),
                       (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    return (rows.select("id", "text_hash", "node", F.col("n").alias("n_shingles"))
            .join(classes, (F.col("n_shingles") > 0) & (rows["node"] == classes["node"]), "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "text_hash"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id.

    Of repeated rows one stays. Where a component has null ids only, each of its texts stays.
    """
    kept = near_copies(docs, words, percent, key, text).where(F.col("id").eqNullSafe(F.col("component_id")))
    # One key, in which null ids are equal: the texts then move once, for the join and for dropping repeated rows.
    kept = kept.select(F.struct(F.col("id").alias("id"), F.col("text_hash").alias("hash")).alias("_key"))
    rows = packed(docs, _key=F.struct(F.col(f"`{key}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("hash")))
    return unpacked(rows.join(kept, "_key", "left_semi").dropDuplicates(["_key"]))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of texts whose 3-word shingles agree by nine tenths."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return near_copies(docs, words=3, percent=90).select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                                                         "n_links")
