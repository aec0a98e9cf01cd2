"""Best-two-fit packing of documents into fixed-length token sequences.

Documents of one length are interchangeable, so the packing is planned on the
histogram of lengths: a sequence is filled greedily, then its smallest document
gives way to two that fill the gap more tightly, and the pattern is repeated
for as long as the lengths last. The plan has a bounded number of patterns
whatever the number of documents, and every document looks up its place by its
rank among those of its length.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import packed, saved, table, unpacked
from .tokens import encoder, vocabulary_path

CAPACITY = 2048
SEPARATOR = 0
BUCKET_ROWS = 20_000  # about so many pieces of one length are ranked together
STRETCH = 1 << 22  # about so many tokens are packed together where the order counts
BLOCK_DOCS = 256  # stored next to each other, which go to one stretch


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token ids of every document, followed by the separator, in pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder. A
    null text is an empty one, which leaves the separator alone. ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            rows, pieces, starts, ids = [], [], [], []
            for i, body in enumerate(texts):
                tokens = encode(body.as_py() or "") + end
                n = len(tokens) // 4
                at, piece = 0, 0
                while at < n:
                    stop = at + ((n - 1) % capacity + 1 if piece == 0 else capacity)
                    rows.append(i)
                    pieces.append(piece)
                    starts.append(at)
                    ids.append(tokens[4 * at:4 * stop])
                    at, piece = stop, piece + 1
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    source = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Patterns of lengths, longest first, with the number of sequences that follow each."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        free, gap, pattern = left.copy(), capacity, []
        while (fits := np.flatnonzero(free[:gap + 1])).size:
            length = int(fits[-1])
            pattern.append(length)
            free[length] -= 1
            gap -= length
        if gap and len(pattern) > 1:
            room = gap + pattern[-1]
            first = np.flatnonzero(free[:room + 1])
            if first.size:
                at = np.searchsorted(first, room - first, "right") - 1
                second = first[np.maximum(at, 0)]
                good = (at >= 0) & ((first != second) | (free[first] > 1))
                total = np.where(good, first + second, 0)
                best = int(total.argmax())
                if total[best] > pattern[-1]:
                    pattern[-1:] = [int(first[best]), int(second[best])]
        pattern.sort(reverse=True)
        lengths, copies = np.unique(pattern, return_counts=True)
        times = int((left[lengths] // copies).min())
        left[lengths] -= times * copies
        plan.append((pattern, times))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Columns: length, first rank, copies in the pattern, first sequence, offset of the first copy."""
    rows, taken, sequence = [], {}, 0
    for pattern, times in plan:
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            copies = pattern.count(length)
            rows.append((length, taken.get(length, 0), copies, sequence, offset))
            taken[length] = taken.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _look_up(places: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces by their rank within their length."""
    at = np.searchsorted(places[:, 0] * 2**44 + places[:, 1], length * 2**44 + rank, "right") - 1
    _, first, copies, sequence, offset = places[at].T
    turn = rank - first
    return sequence + turn // copies, offset + turn % copies * length


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence without gaps.

    Every length must lie between 1 and ``capacity``. ``pieces`` is read more
    than once, so it should be a stored table. An empty table stays empty.
    """
    counts = {r["n"]: r["c"] for r in pieces.groupBy(F.col(length).alias("n")).agg(F.count(F.lit(1)).alias("c"))
              .collect()}  # at most one row for each length
    if counts and (min(counts) < 1 or max(counts) > capacity):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    places = _places(plan_sequences(counts, capacity))

    # The rank within a length, counted in buckets so that a common length fills no single task.
    buckets = 64 + max(counts.values(), default=0) // BUCKET_ROWS
    rows = packed(pieces, _n=length, _o=F.xxhash64(*[F.col(f"`{c}`") for c, t in pieces.dtypes if t != "binary"]))
    rows = rows.withColumn("_b", F.pmod("_o", F.lit(buckets)))
    before = (rows.groupBy("_n", "_b").agg(F.count(F.lit(1)).alias("c"))
              .select(F.col("_n").alias("b_n"), F.col("_b").alias("b_b"),
                      (F.sum("c").over(Window.partitionBy("_n").orderBy("_b")) - F.col("c")).alias("_before")))
    ranked = (rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_n", "_b").orderBy("_o")) - 1)
              .join(before, (F.col("_n") == F.col("b_n")) & (F.col("_b") == F.col("b_b")))
              .withColumn("_rank", F.col("_rank") + F.col("_before")))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(n: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = _look_up(places, n.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = ranked.withColumn("_place", place("_n", "_rank"))
    return unpacked(ranked, sequence_id=F.col("_place.sequence_id"), offset=F.col("_place.offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of ``docs``, with their ids, placed in sequences."""
    return pack(saved(token_pieces(docs, vocabulary or vocabulary_path(), capacity), "token-pieces"), capacity)


def pack_stored(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                stretch: int = STRETCH) -> DataFrame:
    """Like ``pack_documents``, with sequences that follow the order in which ``docs`` is stored.

    ``docs`` must be read from Parquet files; their numbers and row positions
    give the order. Stretches of about ``stretch`` tokens are packed each on its
    own, so a sequence holds documents that were stored near each other.
    """
    name = F.col("_metadata.file_name")
    stored = docs.select(F.struct("doc_id", name.alias("file"), F.col("_metadata.row_index").alias("row")).alias("key"),
                         "text")
    pieces = saved(token_pieces(stored, vocabulary or vocabulary_path(), capacity, key="key")
                   .select("doc_id.*", "piece", "start", "length", "ids")
                   .withColumn("block", F.floor(F.col("row") / BLOCK_DOCS)), "token-pieces")

    # Running totals over blocks within each file, then over files.
    blocks = pieces.groupBy("file", "block").agg(F.sum("length").alias("n"))
    number = F.regexp_extract("file", r"(\d+)", 1).try_cast("bigint")
    files = blocks.groupBy("file").agg(F.sum("n").alias("size")).select(
        "file", (F.sum("size").over(Window.orderBy(number, "file")) - F.col("size")).alias("before"))
    at = F.col("before") + F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")
    blocks = saved(blocks.join(files, "file").select("file", "block", at.alias("at"))
                   .withColumn("stretch", F.floor(F.col("at") / stretch)), "packing-blocks")

    def plan(lengths: np.ndarray, counts: np.ndarray) -> list[tuple[list[int], int]]:
        return plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), capacity)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        sequences = sum(times for _, times in plan(rows["length"].to_numpy(), rows["n"].to_numpy()))
        return pd.DataFrame({"stretch": rows["stretch"].iloc[:1], "sequences": [sequences]})

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("at", "ascending"), ("row", "ascending"), ("piece", "ascending")])
        length = rows["length"].to_numpy()
        rank = pd.Series(length).groupby(length).cumcount().to_numpy()
        sequence, offset = _look_up(_places(plan(*np.unique(length, return_counts=True))), length, rank)
        sequence = pd.factorize(sequence)[0] + rows["first"].to_numpy()  # numbered by their earliest document
        return (rows.select(["doc_id", "piece", "start", "length", "ids"])
                .append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    placed = pieces.join(blocks, ["file", "block"])
    firsts = (placed.groupBy("stretch", "length").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("stretch").applyInPandas(count, "stretch bigint, sequences bigint")
              .select("stretch", (F.sum("sequences").over(Window.orderBy("stretch")) - F.col("sequences")).alias("first")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.join(firsts, "stretch").drop("file", "block").groupBy("stretch").applyInArrow(
        place, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    pieces = saved(token_pieces(docs, vocabulary_path()).withColumn("ids_crc32", F.crc32("ids")), "token-pieces")
    return pack(pieces.drop("ids")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
