"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a policy (a named set of enforced rules) is
applied later by a bitwise AND, and the effect of adding or removing a rule is
computed from the few distinct bitmasks instead of from the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import SPACE_RUN, let, packed, table, unpacked

WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A rule fails where its condition on the measured columns is true."""

    name: str
    bit: int
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the names of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]


# A rule keeps its bit for good: stored ledgers stay readable when rules are added.
RULES = (
    Rule("few_words", 0, lambda: F.col("n_words") < 20),
    Rule("repeated_text", 1, lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    Rule("symbols", 2, lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", 3, lambda: 100 * F.col("n_dup_lines") > 35 * F.col("n_lines")),
    Rule("word_length", 4, lambda: (F.col("word_chars") < 2 * F.col("n_words"))
         | (F.col("word_chars") > 15 * F.col("n_words"))),
    Rule("capitals", 5, lambda: 100 * F.col("n_capitals") > 40 * F.col("word_chars")),
    Rule("few_letters", 6, lambda: 100 * F.col("n_letters") < 50 * F.col("word_chars")),
)
BASE = Policy("base", ("few_words", "repeated_text"))
CURRENT = Policy("2", tuple(r.name for r in RULES))


def mask_of(policy: Policy, rules: Iterable[Rule] = RULES) -> int:
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in set(policy.rules))


def _repeat_words(hashes: Column) -> Column:
    """Words that lie in a window of eight found at least twice in the text.

    Windows are compared by hash. Only texts that have equal windows pay for
    the sort that finds where they start; the rest stop at the distinct count.
    """
    windows = F.when(F.size(hashes) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))).otherwise(
            F.array().cast("array<bigint>"))

    def covered(found: Column) -> Column:
        order = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(runs: Column) -> Column:
            again = F.filter(runs, lambda x, i: (x["h"] == F.get(runs, i - 1)["h"])
                             | (x["h"] == F.get(runs, i + 1)["h"]))
            return F.array_sort(F.transform(again, lambda x: x["i"]))

        def total(at: Column) -> Column:
            return F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))),
                F.lit(0).cast("bigint"), lambda a, x: a + x)

        return let(order, lambda runs: let(starts(runs), total))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint"))
               .otherwise(covered(w)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements the rules read, over whole texts.

    A null text counts as empty: every measurement is then 0. Columns of
    ``docs`` with the name of a measurement are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, SPACE_RUN), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda s: s.rlike("[^ \\t\\n\\x0B\\f\\r]"))
    without = lambda pattern: F.char_length(F.regexp_replace(F.col("_joined"), pattern, ""))
    return (docs.withColumns({"_words": words, "_lines": lines})
            .withColumn("_joined", F.array_join("_words", ""))
            .withColumns({
                "n_words": F.size("_words").cast("bigint"),
                "word_chars": F.char_length("_joined").cast("bigint"),
                "n_symbols": (F.char_length("_joined") - without("[#*$%&|<>]")).cast("bigint"),
                "n_lines": F.size("_lines").cast("bigint"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
                "n_repeat_words": let(F.transform("_words", lambda w: F.xxhash64(w)), _repeat_words),
                "n_capitals": (F.char_length("_joined") - without("\\p{Lu}+")).cast("bigint"),
                "n_letters": (F.char_length("_joined") - without("[\\p{L}\\p{M}]+")).cast("bigint"),
            }).drop("_words", "_lines", "_joined"))


def ledger(docs: DataFrame, text: str = "text", rules: Iterable[Rule] = RULES) -> DataFrame:
    """``docs`` with the measurements and ``failures``, one bit per failed rule."""
    bits = F.lit(0).cast("bigint")
    for rule in rules:
        bits = bits.bitwiseOR(F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("bigint"))
    return measure(docs, text).withColumn("failures", bits)


def rejected(policy: Policy, rules: Iterable[Rule] = RULES) -> Column:
    """Whether a ledger row breaks a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(policy, rules)).cast("bigint")) != 0


def ablation(rows: DataFrame, policies: Iterable[Policy], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per policy and enforced rule: documents that fail it, and those only it rejects.

    The ledger is first counted by bitmask, so the work after that does not
    depend on the number of documents.
    """
    cases = F.array(*[F.struct(F.lit(p.version).alias("policy"), F.lit(r.name).alias("rule"),
                               F.lit(mask_of(p, rules)).cast("bigint").alias("mask"),
                               F.lit(1 << r.bit).cast("bigint").alias("bit"))
                      for p in policies for r in rules if r.name in p.rules])
    hit = F.col("failures").bitwiseAND(F.col("c.mask"))
    return (rows.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("c", F.explode(cases))
            .groupBy("c.policy", "c.rule")
            .agg(F.sum(F.when(hit.bitwiseAND(F.col("c.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(hit == F.col("c.bit"), F.col("n")).otherwise(0)).alias("n_only_this")))


def keep_good(docs: DataFrame, policy: Policy = CURRENT, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their own columns."""
    rows = packed(docs, _text=text)
    return unpacked(ledger(rows, "_text").where(~rejected(policy)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measurements, failure bits and the current policy's verdict."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected(BASE).alias("base_failed"), (~rejected(BASE) & ~rejected(CURRENT)).alias("kept"),
        "n_lines", "n_capitals", "n_letters", "failures", F.lit(CURRENT.version).alias("policy"))
