"""Free-text search over establishment profiles, ranked by presets or by a chosen column.

Identical requests are answered once. A search with terms meets only the
profiles that hold the rarest three-letter piece of its terms; all terms are
then checked on the spot. Profiles travel to the searches once per such piece,
and pairs of a search and a profile never travel before they are ranked. A search
without terms takes all profiles, or those of its ZIP.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_LIMIT = 300
PRESETS = ["all", "gap", "low"]
PRESET_MIN_N = 10  # visits an establishment needs for the presets gap and low
PIECE = 3


def _haystack() -> Column:
    fields = ["establishment_name", "address", "zip", "permit"]
    return F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in fields]))


def _terms(text: Column) -> Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def _pieces(text: Column, size: int) -> Column:
    """Every run of ``size`` letters; a shorter text is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, size))


def distinct_searches(requests: DataFrame) -> DataFrame:
    """(request_id, _search, preset, _zip, _terms): equal searches share the short key ``_search``."""
    read = requests.select("request_id", "preset", F.col("zip").alias("_zip"), _terms(F.col("text")).alias("_terms"))
    return read.filter(F.col("preset").isin(PRESETS)).withColumn(
        "_search", F.unhex(F.md5(F.to_json(F.struct("preset", "_zip", "_terms"))))).distinct()


def _with_terms(searches: DataFrame, profiles: DataFrame) -> DataFrame:
    asked = searches.select("_search", F.explode("_terms").alias("_term")).select(
        "_search", F.explode(_pieces(F.col("_term"), PIECE)).alias("_piece")).distinct()
    held = F.array_distinct(F.flatten(F.array(*[_pieces(F.col("_text"), size) for size in range(1, PIECE + 1)])))

    def holding(pieces: DataFrame, *columns: str) -> DataFrame:
        """Profiles once for each of ``pieces`` they hold. There are few pieces of three letters, so every task has them."""
        return profiles.select(*columns, F.explode(held).alias("_piece")).join(
            F.broadcast(pieces.select("_piece").distinct()), "_piece", "left_semi")

    counts = holding(asked).groupBy("_piece").agg(F.count(F.lit(1)).alias("_holders"))
    # A piece that no profile holds is the rarest of all, and finds nothing.
    rarest = (asked.join(counts, "_piece", "left").groupBy("_search")
              .agg(F.min_by("_piece", F.struct(F.coalesce("_holders", F.lit(0)), "_piece")).alias("_piece")))
    return (holding(rarest, *profiles.columns).join(searches.join(rarest, "_search"), "_piece").drop("_piece")
            .filter(F.forall("_terms", lambda t: F.col("_text").contains(t))
                    & (F.col("_zip").isNull() | (F.col("zip") == F.col("_zip")))))


def matches(searches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profiles found by each distinct search, with its ``_search`` and ``preset``."""
    searches = searches.drop("request_id").distinct()
    profiles = profiles.withColumn("_text", _haystack())
    blank = searches.filter(F.size("_terms") == 0)
    anywhere = (profiles.withColumn("preset", F.explode(F.array(*map(F.lit, PRESETS))))
                .join(blank.filter(F.col("_zip").isNull()), "preset"))
    in_zip = profiles.join(blank, F.col("zip") == F.col("_zip"))
    found = (_with_terms(searches.filter(F.size("_terms") > 0), profiles)
             .unionByName(anywhere).unionByName(in_zip))
    return found.filter((F.col("preset") == "all") | (F.col("n") >= PRESET_MIN_N)).drop("_terms", "_zip", "_text")


def _answers(searches: DataFrame, found: DataFrame, ranked: DataFrame, columns: list[str]) -> DataFrame:
    totals = found.groupBy("_search").agg(F.count(F.lit(1)).alias("total"))
    return (searches.select("request_id", "_search").join(ranked, "_search").join(totals, "_search")
            .select("request_id", *columns, F.col("rank").cast("int").alias("rank"), "permit", "total"))


def _gap() -> Column:
    return F.round(F.col("latest") - F.col("weighted"), 1)


def search_profiles(requests: DataFrame, profiles: DataFrame, limit: int = RESULT_LIMIT) -> DataFrame:
    """The best ``limit`` profiles of each request in the order of its preset, and the number of all matches.

    ``all`` puts the most visited first, ``gap`` those whose latest score most
    exceeds their record, ``low`` the lowest records.
    """
    searches = distinct_searches(requests)
    found = matches(searches, profiles)
    value = (F.when(F.col("preset") == "all", -F.col("n").cast("double"))
             .when(F.col("preset") == "gap", -_gap()).otherwise(F.col("weighted")))
    best = Window.partitionBy("_search").orderBy(value.asc_nulls_last(), "permit")
    ranked = found.select("_search", "permit", F.row_number().over(best).alias("rank")).filter(F.col("rank") <= limit)
    return _answers(searches, found, ranked, [])


def sorted_search(requests: DataFrame, profiles: DataFrame, reverse: bool = False,
                  limit: int = RESULT_LIMIT) -> DataFrame:
    """The matches of each request under every column a user can sort by.

    Names and ZIPs rise by Unicode collation, numbers and dates fall;
    ``reverse`` turns all of them round. NULLs come last either way, and ties
    go by permit.
    """
    numbers = {"n": F.col("n"), "latest": F.col("latest"), "weighted": F.col("weighted"), "gap": _gap(),
               "last_date": F.unix_date("last_date")}
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    keys = [F.struct(F.lit(k).alias("sort_key"), F.col(c).alias("text"), no_number.alias("number"))
            for k, c in {"name": "establishment_name", "zip": "zip"}.items()]
    keys += [F.struct(F.lit(k).alias("sort_key"), no_text.alias("text"), (-v.cast("double")).alias("number"))
             for k, v in numbers.items()]
    searches = distinct_searches(requests)
    found = matches(searches, profiles)
    keyed = found.select("_search", "permit", F.inline(F.array(*keys)))
    text, number = F.collate("text", "UNICODE"), F.col("number")
    order = ([text.desc_nulls_last(), number.desc_nulls_last()] if reverse
             else [text.asc_nulls_last(), number.asc_nulls_last()])
    best = Window.partitionBy("_search", "sort_key").orderBy(*order, "permit")
    ranked = keyed.select("_search", "sort_key", "permit", F.row_number().over(best).alias("rank")).filter(
        F.col("rank") <= limit)
    return _answers(searches, found, ranked, ["sort_key"])
