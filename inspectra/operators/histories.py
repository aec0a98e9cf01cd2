"""Per-visit histories: numbered visits, the codes cited on each, readable detail.

Numbering a permit's visits by date is a ranking over the whole permit, but
a single permit can hold a large share of all visits. Instead of one window
over each permit, visits are ranked within (permit, year), and a small count
table with a row per permit and year supplies each year's offset. Visits of one
year differ in day, type or score, which bounds how many of them a task ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import code_number, score_band
from .insights import code_map


def code_sets(facts: DataFrame) -> DataFrame:
    """Per permit, date and type: distinct catalogue-matched codes, sorted by numeric value."""
    matched = facts.filter(F.col("category").isNotNull())
    entry = F.struct(F.col("cited_code").try_cast("double").alias("n"), F.col("cited_code").alias("t"))
    return (matched.groupBy("permit", "inspection_date", "inspection_type")
            .agg(F.array_sort(F.collect_set(entry)).alias("_e"))
            .select(F.col("permit").alias("_p"), F.col("inspection_date").alias("_d"),
                    F.col("inspection_type").alias("_t"),
                    F.transform("_e", lambda e: e["t"]).alias("codes")))


def visit_sequence(visits: DataFrame) -> DataFrame:
    """Adds ``seq``, a permit's visits numbered from 1 by date, then report order, and ``newest``, the same from the last.

    Visits without a permit or date have no number and are left out.
    """
    dated = (visits.withColumn("_year", F.year("inspection_date"))
             .filter(F.col("permit").isNotNull() & F.col("_year").isNotNull()))
    within_year = Window.partitionBy("permit", "_year").orderBy("inspection_date", "_ord", "inspection_type", "score")
    ranked = dated.withColumn("_local", F.row_number().over(within_year))
    # Counted by their last number, so that this reads the same shuffled visits as the ranking.
    per_year = ranked.groupBy("permit", "_year").agg(F.max("_local").alias("_year_n"))
    permit = Window.partitionBy("permit")
    before = permit.orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_year.select(F.col("permit").alias("_op"), F.col("_year").alias("_oy"),
                              F.coalesce(F.sum("_year_n").over(before), F.lit(0)).alias("_offset"),
                              F.sum("_year_n").over(permit).alias("_n"))
    joined = ranked.join(offsets, (ranked["permit"] == offsets["_op"]) & (ranked["_year"] == offsets["_oy"]), "inner")
    seq = F.col("_offset") + F.col("_local")
    return joined.withColumns({"seq": seq.cast("int"), "newest": (F.col("_n") - seq + 1).cast("int")}) \
        .drop("_year", "_local", "_op", "_oy", "_offset", "_n")


def visit_histories(visits: DataFrame, facts: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Every visit with its sequence number and the catalogue codes cited that day and type.

    Codes ignore the score, so same-day visits of one type share them; a
    visit with NULL type never matches and gets an empty list. ``kept`` names
    columns of ``visit_sequence`` to carry along.
    """
    seq = visit_sequence(visits)
    codes = code_sets(facts)
    joined = seq.join(codes, (seq["permit"] == codes["_p"]) & (seq["inspection_date"] == codes["_d"])
                      & (seq["inspection_type"] == codes["_t"]), "left")
    return joined.select("permit", "seq", "inspection_date", "inspection_type", "score",
                         F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("codes"), *kept)


def counted_from_newest(histories: DataFrame) -> DataFrame:
    """Adds ``newest``, a permit's visits numbered from 1 for the latest, to histories without it."""
    counts = histories.groupBy(F.col("permit").alias("_p")).agg(F.max("seq").alias("_n"))
    return histories.join(counts, histories["permit"] == counts["_p"], "inner") \
        .withColumn("newest", (F.col("_n") - F.col("seq") + 1).cast("int"))


def visit_detail(histories: DataFrame, codes: DataFrame) -> DataFrame:
    """Visits newest first with decoded violations and a score band.

    Codes are looked up by integer-normalised code in a map built from the
    catalogue (a scalar subquery, bounded by the catalogue size); unknown
    codes read ``Code N``. A visit without codes reads ``not scored`` when
    it has no score and ``no violations`` otherwise. Histories that carry
    ``newest`` are not counted again.
    """
    one_each = code_map(codes).groupBy("code").agg(F.min("explanation").alias("explanation"))  # 7 and 07 are one code
    cmap = one_each.agg(
        F.map_from_entries(F.collect_list(F.struct("code", "explanation")))).scalar()
    numbered = histories if "newest" in histories.columns else counted_from_newest(histories)
    decoded = F.transform("codes", lambda c: F.coalesce(F.try_element_at(F.col("_cmap"), code_number(c)),
                                                        F.concat(F.lit("Code "), c)))
    details = (F.when(F.size("codes") > 0, decoded)
               .when(F.col("score").isNull(), F.array(F.lit("not scored")))
               .otherwise(F.array(F.lit("no violations"))))
    return numbered.withColumn("_cmap", cmap).select(
        "permit", "newest", "inspection_date", "inspection_type", "score", score_band("score").alias("band"),
        details.alias("details"))


def followup_outcomes(histories: DataFrame) -> DataFrame:
    """For each regular inspection day with violations, what the next follow-up found.

    The follow-up is the permit's first one after that day and before its next
    regular inspection. Its codes split the day's codes into repeated and
    corrected ones; without a follow-up all these columns are NULL.
    """
    def codes_of(kind: str):
        return F.max(F.when(F.col("inspection_type") == kind, F.col("codes")))
    days = histories.groupBy("permit", "inspection_date").agg(codes_of("REGULAR").alias("codes"),
                                                              codes_of("FOLLOWUP").alias("_found"))
    later = Window.partitionBy("permit").orderBy(F.desc("inspection_date")).rowsBetween(
        Window.unboundedPreceding, -1)
    regular = F.min(F.when(F.col("codes").isNotNull(), F.col("inspection_date"))).over(later)
    followup = F.min(F.when(F.col("_found").isNotNull(), F.struct("inspection_date", "_found"))).over(later)
    ahead = (days.withColumn("_regular", regular).withColumn("_followup", followup)
             .filter(F.size("codes") > 0))
    in_time = F.col("_regular").isNull() | (F.col("_followup.inspection_date") < F.col("_regular"))
    outcome = F.when(in_time, F.col("_followup"))
    return ahead.withColumn("_outcome", outcome).select(
        "permit", "inspection_date", "codes", F.col("_outcome.inspection_date").alias("followup_date"),
        F.datediff("_outcome.inspection_date", "inspection_date").alias("days"),
        F.array_except("codes", "_outcome._found").alias("corrected"),
        F.array_intersect("codes", "_outcome._found").alias("repeated"))
