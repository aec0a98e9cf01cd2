"""Published site data as compact JSON records.

Every output of the static site becomes rows of one table
``(document, key, item_no, record)`` where ``record`` is a compact JSON
object:

* ``profiles``: one record per scored establishment (short keys ``p n a z
  lat lon c l w v x f t``), plus one ``profiles_meta`` record with the
  as-of date and the half-life in years;
* ``histories``: one record per visit (``d t s v`` plus the permit and its
  sequence number ``i``, oldest first). Visits are not gathered into one
  array per establishment: one establishment may hold a large share of all
  visits, and a per-record layout keeps every shard bounded;
* ``insights``: the eleven named results, one record per item (``key`` is
  the result's name, ``item_no`` its order);
* ``boundaries``: one record per simplified ring of the county or a ZIP.

Records are built with ``to_json`` in the JVM. For an export they are dealt
to shards of bounded size, each with a digest that tells whether it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import boundaries, histories, insights, scoring

RECORD_COLUMNS = ["document", "key", "item_no", "record"]

# Start and end of the known gap in published reports, stated on the site.
COVERAGE_GAP = ("2024-02-15", "2024-04-30")

SHARD_RECORDS = 50_000  # on average, at most
RUN = 1000  # successive items of one key that share a shard


def _records(df: DataFrame, document: str, key: Column, item_no: Column | None, fields: list[Column]) -> DataFrame:
    item = item_no if item_no is not None else F.lit(None)
    return df.select(F.lit(document).alias("document"), key.cast("string").alias("key"),
                     item.cast("long").alias("item_no"),
                     F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record"))


def _iso(c: str) -> Column:
    return F.date_format(F.col(c), "yyyy-MM-dd")


def profile_records(rollup: DataFrame, establishments: DataFrame, visits: DataFrame,
                    half_life_days: float) -> DataFrame:
    prof = scoring.establishment_profiles(rollup, establishments)
    items = _records(prof, "profiles", F.col("permit"), None, [
        F.col("permit").alias("p"), F.col("establishment_name").alias("n"), F.col("address").alias("a"),
        F.col("zip").alias("z"), "lat", "lon", F.col("n").alias("c"), F.col("latest").alias("l"),
        F.col("weighted").alias("w"), F.col("mean").alias("v"), F.col("worst").alias("x"),
        _iso("first_date").alias("f"), _iso("last_date").alias("t")])
    meta = visits.agg(F.max("inspection_date").alias("asof"))
    meta_rec = _records(meta, "profiles_meta", F.lit("meta"), None, [
        _iso("asof").alias("asof"), F.lit(half_life_days / 365.0).alias("half_life_years")])
    return items.unionByName(meta_rec)


def history_records(visits_ord: DataFrame, facts: DataFrame) -> DataFrame:
    hist = histories.visit_histories(visits_ord, facts)
    return _records(hist, "histories", F.col("permit"), F.col("seq"), [
        F.col("permit").alias("p"), F.col("seq").alias("i"), _iso("inspection_date").alias("d"),
        F.coalesce(F.col("inspection_type"), F.lit("")).alias("t"), F.round("score", 1).alias("s"),
        F.col("codes").alias("v")])


def insight_records(visits: DataFrame, scored: DataFrame, facts: DataFrame, rollup: DataFrame,
                    establishments: DataFrame, codes: DataFrame) -> DataFrame:
    names = establishments.select(F.col("permit").alias("_np"), F.col("establishment_name").alias("_name"))
    eligible = scoring.eligible_permits(rollup)
    gap_top = scoring.reputation_gap(eligible, establishments)
    low_top = scoring.persistently_low(eligible, establishments)
    profiles = scoring.establishment_profiles(rollup, establishments)

    def packed(df: DataFrame, key: str, with_gap: bool) -> DataFrame:
        fields = [F.col("permit").alias("p"), F.coalesce("establishment_name", F.lit("")).alias("name"),
                  "n", F.round("latest", 0).alias("latest"), F.round("weighted", 1).alias("weighted"),
                  F.round("mean", 1).alias("plain")]
        if with_gap:
            fields.append(F.round("gap", 1).alias("gap"))
        return _records(df, "insights", F.lit(key), F.col("rank"), fields)

    head = insights.headline_counts(visits, facts)
    parts = [
        _records(head, "insights", F.lit("headline"), None, [
            F.col("visits").alias("inspections"), "scored", F.col("permits").alias("establishments"),
            F.col("citations").alias("violations_recorded"), _iso("first_date").alias("first"),
            _iso("last_date").alias("last")]),
        _records(insights.yearly_trend(scored), "insights", F.lit("yearly"), F.col("year"),
                 ["year", "n", "median", "q1", "q3", "mean"]),
        _records(insights.score_distribution(scored), "insights", F.lit("distribution"),
                 F.col("lower"), ["band", "n"]),
        _records(insights.top_violations(facts), "insights", F.lit("top_violations"), F.col("rank"), [
            "code", F.col("explanation").alias("text"), "category", "n"]),
        _records(insights.zip_stats(scored, establishments).withColumn(
            "_rank", F.row_number().over(_by_mean())), "insights", F.lit("by_zip"), F.col("_rank"), [
            "zip", "n", "median", F.round("mean", 2).alias("mean"), F.col("permits").alias("establishments")]),
        _records(eligible.agg(F.count(F.lit(1)).alias("n")), "insights", F.lit("metric_eligible"), None,
                 [F.col("n").alias("eligible")]),
        packed(gap_top, "clean_now_bad_history", True),
        packed(low_top, "persistent", False),
        _records(eligible.join(names, eligible["permit"] == names["_np"], "left"), "insights", F.lit("scatter"),
                 None, [F.round("weighted", 1).alias("x"), F.round("latest", 0).alias("y"), "n",
                        F.coalesce("_name", F.lit("")).alias("name"), F.col("permit").alias("p")]),
        _records(insights.coverage_counts(visits, establishments, profiles), "insights", F.lit("coverage"), None, [
            F.lit(COVERAGE_GAP[0]).alias("gap_start"), F.lit(COVERAGE_GAP[1]).alias("gap_end"),
            F.col("null_scores").alias("unscored_visits"), F.col("zero_scores").alias("zero_sentinel_excluded"),
            F.col("dim_rows").alias("establishments_total"), "with_address", "with_zip", "geocoded"]),
        _records(insights.code_map(codes), "insights", F.lit("codes"), F.col("code").try_cast("long"), [
            "code", F.col("explanation").alias("t"), F.col("category").alias("c")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _by_mean():
    # The ZIP table has at most one row per ZIP with many visits: a small, global ordering.
    return Window.orderBy(F.col("mean").asc(), F.col("zip").asc())


def boundary_records(features: DataFrame) -> DataFrame:
    rings = boundaries.simplify_boundaries(boundaries.boundary_rings(features))
    pts = F.transform("ring", lambda p: F.array(p["lon"], p["lat"]))
    return _records(rings, "boundaries", F.col("area_id"), F.col("ring_no"), [
        F.col("kind"), F.when(F.col("kind") == "zip", F.col("area_id")).alias("zip"), pts.alias("ring")])


def site_records(visits_ord: DataFrame, facts: DataFrame, rollup: DataFrame, establishments: DataFrame,
                 codes: DataFrame, features: DataFrame, half_life_days: float) -> DataFrame:
    """Every published record: profiles, histories, insights and boundaries."""
    visits = visits_ord.drop("_ord")
    scored = visits.filter(F.col("score") > 0)
    return (profile_records(rollup, establishments, visits, half_life_days)
            .unionByName(history_records(visits_ord, facts))
            .unionByName(insight_records(visits, scored, facts, rollup, establishments, codes))
            .unionByName(boundary_records(features)))


def sharded(records: DataFrame) -> DataFrame:
    """``records`` with ``shard``; each named insight becomes a document of its own (``insights-yearly``).

    The number of shards doubles with a document's size, so most exports leave
    it alone. A record keeps its shard when its values change, and new visits
    of an establishment go to the shard of its latest ones.
    """
    named = records.withColumn("document", F.when(F.col("document") == "insights", F.concat_ws("-", "document", "key"))
                               .otherwise(F.col("document")))
    sizes = named.groupBy("document").agg(F.count(F.lit(1)).alias("n"))
    shards = F.pow(F.lit(2), F.greatest(F.ceil(F.log2(F.col("n") / SHARD_RECORDS)), F.lit(0))).cast("long")
    place = F.xxhash64("document", "key", F.floor(F.col("item_no") / RUN), F.get_json_object("record", "$.p"))
    # One row per document, of which there are a few: no need to bring each document's records together.
    return (named.join(F.broadcast(sizes.select("document", shards.alias("shards"))), "document")
            .withColumn("shard", F.pmod(place, F.col("shards"))).drop("shards"))


def shard_digests(records: DataFrame) -> DataFrame:
    """Per shard the number of records, their size as lines and a digest that does not depend on their order."""
    sums = [F.sum(F.xxhash64(F.lit(salt), "key", "item_no", "record").cast("decimal(20,0)")) for salt in (1, 2)]
    return records.groupBy("document", "shard").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("record") + 1).cast("long").alias("bytes"),
        F.concat_ws(" ", *sums).alias("digest"))


def open_dataset(facts: DataFrame) -> DataFrame:
    """Facts with ``page`` and ``table_no`` as the text cells of the open dataset.

    ``violations`` is the code as cited; ``violation_code`` repeats it where the catalogue has it.
    """
    day = {name: F.date_format(name, "yyyy-MM-dd") for name in ("inspection_date", "scrape_date")}
    return facts.select(
        "permit", "establishment_name", "address", day["inspection_date"].alias("date"), "inspection_type",
        "food_or_retail", F.col("score").cast("string").alias("score"), F.col("cited_code").alias("violations"),
        day["scrape_date"].alias("scrape_date"), "page", "table_no", "source_file", "category",
        F.when(F.col("category").isNotNull(), F.col("cited_code")).alias("violation_code"), "explanation")
