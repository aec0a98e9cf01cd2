"""URL filters by hashed host-suffix and path-prefix expressions.

Each URL is expanded into the expressions a rule could be filed under: every
suffix of its host, alone and with every folder prefix of its path. Expressions meet the
rules in an equi-join on a short hash prefix; the full digest and the rule's
exact path then confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import lower_ascii, packed, table, unpacked

SHORT = 8  # hex digits of the digest that the join compares

#: (host, path, verdict) of the site policy.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, "(?s)^(.*/)", 1)


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule (host, path, verdict) fits its host and all subdomains where the
    URL's path starts with the rule's. The longest fitting rule wins; of equally
    long ones that with the longer host, then a block. Without a fitting rule
    (null or malformed URLs always) ``rule`` is null and the verdict is
    ``default``. Repeated rows stay repeated; columns of ``pages`` with these
    four names are replaced.
    """
    filed = (rules.where(F.col("host") != "").select(
        F.col("host").alias("r_host"), F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict"),
        F.sha2(F.concat("host", _folder(F.col("path"))), 256).alias("r_digest"))
        .withColumn("r_short", F.substring("r_digest", 1, SHORT)))
    # No URL needs more labels or folders than the longest rule has.
    labels, folders = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", "\\."))), F.lit(0)),
        F.coalesce(F.max(F.size(F.split("path", "/"))), F.lit(0))).first()
    parts = F.split("_host", "\\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
                        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    steps = F.split("_path", "/")
    folder_paths = F.when(F.size(steps) > 1, F.transform(
        F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(max(folders - 1, 1)))),
        lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))))
    paths = F.concat(F.array(F.lit("")), F.coalesce(folder_paths, F.array().cast("array<string>")))
    found = (pages.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct()
             .withColumns({"_host": host_of(F.col("_url")), "_path": path_of(F.col("_url"))})
             .where(F.col("_host") != "")
             .withColumn("_suffix", F.explode(hosts)).withColumn("_prefix", F.explode(paths))
             .withColumn("_digest", F.sha2(F.concat("_suffix", "_prefix"), 256))
             .withColumn("_short", F.substring("_digest", 1, SHORT))
             .join(filed, F.col("_short") == F.col("r_short"))
             .where((F.col("_digest") == F.col("r_digest")) & F.col("_path").startswith(F.col("r_path")))
             .groupBy("_url").agg(F.max(F.struct(
                 (F.length("r_host") + F.length("r_path")).alias("size"), F.length("r_host").alias("host_size"),
                 F.col("r_verdict").alias("verdict"), F.concat("r_host", "r_path").alias("rule"))).alias("_best")))
    rows = packed(pages, _page=url).join(found, F.col("_page") == F.col("_url"), "left")
    return unpacked(rows, host=host_of(F.col("_page")), path=path_of(F.col("_page")), rule=F.col("_best.rule"),
                    verdict=F.coalesce(F.col("_best.verdict"), F.lit(default)))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the site policy."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge(pages, rule_table(spark, SITE_RULES)).select("page_id", "host", "path", "rule", "verdict")
