"""Mixing sources to target weights with Pfair scheduling.

Sources are cut into blocks of about equal text. In a cycle a source of integer
weight w gets w slots; its i-th block is released at i/w and due at (i+1)/w of
the cycle, and the earliest deadline among the released blocks takes each slot.
Any prefix of the mix then holds every source to its target within one block.
The schedule depends on the weights alone, so rows find their slot by a join.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .common import packed, table, unpacked

BLOCK_CHARS = 65_536
CYCLE = 256
BUCKET_CHARS = 1 << 26  # of one source, in about which running totals are taken together
BROADCAST_ROWS = 500_000  # a longer plan is joined by a shuffle


def pfair_cycle(weights: Mapping[str, int]) -> list[tuple[str, int]]:
    """One cycle of slots as (source, number of its block in the cycle)."""
    cycle = sum(weights.values())
    windows = sorted((i * cycle // w, -(-(i + 1) * cycle // w), source, i)
                     for source, w in weights.items() for i in range(w))
    ready: list[tuple[int, str, int]] = []
    slots, at = [], 0
    for now in range(cycle):
        while at < len(windows) and windows[at][0] <= now:
            heapq.heappush(ready, windows[at][1:])
            at += 1
        _, source, i = heapq.heappop(ready)
        slots.append((source, i))
    return slots


def tempered_weights(sizes: Mapping[str, int], power: float = 0.7, cycle: int = CYCLE) -> dict[str, int]:
    """Integer weights proportional to size ** power, so small sources count for more than their size."""
    shares = {s: max(n, 1) ** power for s, n in sizes.items()}
    total = sum(shares.values())
    return {s: max(1, round(cycle * x / total)) for s, x in shares.items()}


def source_sizes(docs: DataFrame, source: str = "source", size: str | Column = "text") -> dict[str, int]:
    """Code points per source: one number for each source, whatever the number of documents."""
    rows = docs.groupBy(F.coalesce(F.col(source), F.lit("")).alias("s")).agg(
        F.sum(_chars(size)).alias("n")).collect()
    return {r["s"]: r["n"] for r in rows}


def _chars(size: str | Column) -> Column:
    """At least one: the code points of a text column, or a number given as such."""
    chars = F.char_length(F.col(f"`{size}`")) if isinstance(size, str) else size
    return F.greatest(F.coalesce(chars, F.lit(0)), F.lit(1)).cast("bigint")


def _schedule(spark: SparkSession, weights: Mapping[str, int], blocks: Mapping[str, int]) -> DataFrame:
    """Slots of every phase; a phase ends when a source runs out and the others share its slots."""
    lasts = {s: -(-n // weights[s]) for s, n in blocks.items()}
    rows, first_cycle, first_slot = [], 0, 0
    for end in sorted(set(lasts.values())):
        active = {s: weights[s] for s in sorted(blocks) if lasts[s] >= end}
        size = sum(active.values())
        rows += [(s, i, first_cycle, end, first_slot + k, size) for k, (s, i) in enumerate(pfair_cycle(active))]
        first_slot += (end - first_cycle) * size
        first_cycle = end
    plan = spark.createDataFrame(rows, "m_source string, m_turn bigint, m_from bigint, m_to bigint, "
                                       "m_slot bigint, m_size bigint")
    return F.broadcast(plan) if len(rows) <= BROADCAST_ROWS else plan


def mix(docs: DataFrame, weights: Mapping[str, int] | None = None, block_chars: int = BLOCK_CHARS,
        source: str = "source", size: str | Column = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``mix_block``, the source's block, and ``mix_slot``, the block's place in the mix.

    ``size`` is the text column or an expression for a row's size. ``weights``
    gives integer slots per cycle; unnamed sources get one, and without it
    weights are tempered sizes. Sources are collections, not hosts: the plan
    grows with the square of their number, never with that of the rows. Every row is kept once: when a source
    is used up, the others share its slots by their weights. A source's rows
    come in hashed order of ``key``. Null sources form one source; null and
    empty texts count one character. An empty table gives an empty mix.
    """
    sizes = source_sizes(docs, source, size)
    weights = tempered_weights(sizes) if weights is None else {s: max(1, weights.get(s, 1)) for s in sizes}
    blocks = {s: -(-n // block_chars) for s, n in sizes.items()}
    plan = _schedule(docs.sparkSession, weights, blocks)

    # Prefix sums in two steps, so that no task needs a whole source.
    bits = 8 + (max(sizes.values(), default=0) // BUCKET_CHARS).bit_length()
    rows = packed(docs, _s=F.coalesce(F.col(source), F.lit("")), _n=_chars(size),
                  _o=F.xxhash64(F.lit("mix"), F.col(key).cast("string")))
    rows = rows.withColumn("_b", F.shiftrightunsigned("_o", 64 - bits))
    before = (rows.groupBy("_s", "_b").agg(F.sum("_n").alias("n"))
              .select(F.col("_s").alias("o_s"), F.col("_b").alias("o_b"),
                      (F.sum("n").over(Window.partitionBy("_s").orderBy("_b")) - F.col("n")).alias("_before")))
    here = Window.partitionBy("_s", "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = F.coalesce(F.from_json(F.lit(json.dumps(weights)), "map<string,bigint>")[F.col("_s")], F.lit(1))
    placed = (rows.withColumn("_at", F.sum("_n").over(here) - F.col("_n"))
              .join(before, (F.col("_s") == F.col("o_s")) & (F.col("_b") == F.col("o_b")))
              .withColumn("_at", F.col("_at") + F.col("_before"))
              .withColumns({"_block": F.floor(F.col("_at") / block_chars), "_w": turns})
              .withColumns({"_cycle": F.floor(F.col("_block") / F.col("_w")), "_turn": F.col("_block") % F.col("_w")})
              .join(plan, (F.col("_s") == F.col("m_source")) & (F.col("_turn") == F.col("m_turn"))
                    & (F.col("_cycle") >= F.col("m_from")) & (F.col("_cycle") < F.col("m_to"))))
    return unpacked(placed, mix_block=F.col("_block"), mix_start=F.col("_at"),
                    mix_slot=F.col("m_slot") + (F.col("_cycle") - F.col("m_from")) * F.col("m_size"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document comes in a mix that gives small sources more than their size.

    Reading by ``mix_slot``, then ``mix_start``, gives the mix.
    """
    docs = table(spark, folder, "documents").select("doc_id", "source", F.char_length("text").alias("chars"))
    return mix(docs, size=F.col("chars")).select("doc_id", "source", "mix_block", "mix_slot", "mix_start")
