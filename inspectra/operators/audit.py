"""Reconciliation of the published outputs against each other and the facts.

Each check is one row ``(check, passed, observed, expected)``. Checks run
over whole tables with aggregates and anti-join counts; nothing is
collected. A failed check is a reported row, not an aborted build, so one
run shows every problem at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import histories, insights, scoring

# Fewest catalogue codes a healthy code map holds.
MIN_CODES = 40
# Scores at or above this value are impossible.
SCORE_CEILING = 101.0


def _check(name: str, observed: Column, passed: Column, expected: str) -> Column:
    return F.struct(F.lit(name).alias("check"), passed.alias("passed"), observed.cast("string").alias("observed"),
                    F.lit(expected).alias("expected"))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.btrim(F.col(c)) == "")


def reconcile(facts: DataFrame, visits_ord: DataFrame, rollup: DataFrame, establishments: DataFrame,
              codes: DataFrame) -> DataFrame:
    """All checks over the facts and the outputs derived from them.

    Each table gives one row with everything counted in it; these rows are
    merged into one, from which every check is read.
    """
    visits = visits_ord.drop("_ord")
    scored = visits.filter(F.col("score") > 0)
    eligible = scoring.eligible_permits(rollup)
    ranked = scoring.reputation_gap(eligible, establishments).unionByName(
        scoring.persistently_low(eligible, establishments))
    ranked_ids = ranked.select("permit").distinct()
    profiles = scoring.establishment_profiles(rollup, establishments)
    histories_by_permit = histories.visit_histories(visits_ord, facts).groupBy("permit").agg(
        F.count(F.lit(1)).alias("n"))
    named = insights.code_map(codes).select("code")
    rows = F.count(F.lit(1))
    counts = [
        visits.agg(rows.alias("visits"), F.max("inspection_date").cast("string").alias("as_of"),
                   F.count_if(F.col("score") > 0).alias("scored"), F.count_if(F.col("score") == 0).alias("zero"),
                   F.count_if(F.col("score").isNull()).alias("unscored"),
                   F.count_if(F.col("score") >= SCORE_CEILING).alias("too_high")),
        facts.agg(F.count_if(~F.col("permit").rlike("^[0-9]+$") | F.col("inspection_date").isNull()).alias("invalid")),
        ranked.agg(F.count_if(_blank("establishment_name")).alias("unnamed"),
                   F.count_if(_blank("permit")).alias("no_permit")),
        profiles.agg(rows.alias("profiles")),
        histories_by_permit.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("histories")),
        named.agg(rows.alias("codes")),
        insights.score_distribution(scored).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("in_bands")),
        ranked_ids.join(profiles.select("permit"), "permit", "left_anti").agg(rows.alias("no_profile")),
        ranked_ids.join(histories_by_permit, "permit", "left_anti").agg(rows.alias("no_history")),
        insights.top_violations(facts).join(named, "code", "left_anti").agg(rows.alias("unresolved")),
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    merged = merged.agg(*[F.max(c).alias(c) for c in merged.columns])

    c = F.col
    states = c("scored") + c("unscored") + c("zero")

    def none(name: str, count: str, expected: str) -> Column:
        return _check(name, c(count), c(count) == 0, expected)

    def equal(name: str, a: Column, b: Column) -> Column:
        return _check(name, F.concat_ws(" vs ", a.cast("string"), b.cast("string")), a == b, "equal")

    return merged.select(F.inline(F.array(
        none("ranked_rows_have_names", "unnamed", "0 unnamed"),
        none("ranked_rows_have_permits", "no_permit", "0 blank"),
        _check("profiles_present", c("profiles"), c("profiles") > 0, "> 0"),
        _check("as_of_date_present", c("as_of"), c("as_of").isNotNull(), "a date"),
        none("ranked_permits_have_profiles", "no_profile", "0 missing"),
        none("ranked_permits_have_histories", "no_history", "0 missing"),
        _check("code_map_loaded", c("codes"), c("codes") > MIN_CODES, f"> {MIN_CODES}"),
        none("top_codes_resolve", "unresolved", "0 unresolved"),
        equal("history_total_equals_headline", c("histories"), c("visits")),
        equal("score_states_add_up", states, c("visits")),
        equal("bands_add_up", c("in_bands"), c("scored")),
        none("scores_below_ceiling", "too_high", f"0 at or above {SCORE_CEILING:g}"),
        none("facts_have_permit_and_date", "invalid", "0 invalid"))))
