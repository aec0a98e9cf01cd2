"""Report discovery on the health department's site: page anchors and media URLs.

Pages are parsed with regular expressions evaluated in the JVM: comments and
script elements are removed first (their anchors are not links), then each
``a`` element with an href is pulled out with its position. Only
entity decoding of the short link texts runs in Python, batched through Arrow.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.urls import resolve_url, url_fields

# Spreadsheet formats a report may be published in (lower-case suffixes).
REPORT_EXTENSIONS = [".xlsx", ".xls", ".csv"]

# A link is the score report when its text reads like the published label,
# or its file name follows the report naming convention (case ignored).
REPORT_TEXT_PATTERN = r"(?iU)inspection\s+scores"
REPORT_HREF_PATTERN = r"(?i)Report_\d+.*establishments"

# Words of media URLs, in any case, that mark inspection data and guidance documents.
DATA_WORDS = ["inspection", "establishments", "premise", "foodservice", "scores"]
GUIDANCE_WORDS = ["codes", "poster", "guideline", "form", "sheet-", "template"]

COMMENT = r"(?s)<!--.*?-->"
SCRIPT = r"(?is)<script\b[^>]*>.*?</script\s*>"
# The rest of a tag: quoted attribute values may hold ">".
TAG_REST = r"""(?:[^'">]++|"[^"]*+"|'[^']*+')*+>"""
TAG = r"(?i)</?[a-z!]" + TAG_REST + r"|</?[a-zA-Z!][^>]*>"
# A link ends at its end tag; where that is missing, at the next link or the end of the page.
ANCHOR = r"(?is)<a(?=\s)" + TAG_REST + r".*?(?=</a\s*>|<a\s|\z)"
INNER = r"(?is)^<a(?=\s)" + TAG_REST + r"(.*)$"
VALUE = r"""("[^"]*"|'[^']*'|[^\s"'>]+)"""
OTHER_ATTRIBUTE = r"""[\s/]*+(?!href\s*=)[^\s=>"'/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+"""
HREF_VALUE = rf"(?is)^<a(?=\s)(?:{OTHER_ATTRIBUTE})*+[\s/]*+href\s*=\s*{VALUE}"
# Stands for a removed comment or script, which parts words like any other tag.
REMOVED = "<!>"


@F.pandas_udf(T.StringType())
def decode_entities(text: pd.Series) -> pd.Series:
    """HTML character references decoded (named and numeric)."""
    return text.map(lambda t: html.unescape(t) if isinstance(t, str) and "&" in t else t)


def _has_href(tag: Column) -> Column:
    return tag.rlike(HREF_VALUE)


def is_report_file(href: Column) -> Column:
    """The lower-cased href ends in a spreadsheet suffix."""
    h = F.lower(href)
    cond = F.lit(False)
    for ext in REPORT_EXTENSIONS:
        cond = cond | h.endswith(ext)
    return cond


def _mentions(url: Column, words: list[str]) -> Column:
    return F.exists(F.array(*map(F.lit, words)), lambda w: F.lower(url).contains(w))


def _anchor(tag: Column, tag_text: str) -> Column:
    quoted = F.regexp_extract(tag, HREF_VALUE, 1)
    href = F.regexp_replace(quoted, r"""^["']|["']$""", "")
    raw_text = F.regexp_replace(F.regexp_extract(tag, INNER, 1), TAG, tag_text)
    return F.struct(href.alias("href"), raw_text.alias("raw_text"))


def page_anchors(pages: DataFrame, spreadsheets_only: bool = True, tag_text: str = "") -> DataFrame:
    """Anchors with an href outside comments and scripts: (page_id, url, pos, href, text).

    Each page is handled within its own row with array functions, so no
    shuffle is needed. ``pos`` numbers the kept anchors of a page from 0 in
    document order. ``text`` is the inner text with ``tag_text`` in place of
    each tag, entities decoded, white space collapsed and trimmed.
    """
    visible = F.regexp_replace(F.regexp_replace(F.col("html"), COMMENT, REMOVED), SCRIPT, REMOVED)
    tags = F.regexp_extract_all(visible, F.lit(ANCHOR), 0)
    anchors = F.transform(F.filter(tags, _has_href), lambda t: _anchor(t, tag_text))
    if spreadsheets_only:
        anchors = F.filter(anchors, lambda a: is_report_file(a["href"]))
    exploded = pages.select("page_id", "url", F.posexplode(anchors).alias("pos", "a"))
    text = F.trim(F.regexp_replace(decode_entities(F.col("a.raw_text")), r"(?U)\s+", " "))
    return exploded.select("page_id", "url", F.col("pos").cast("int").alias("pos"),
                           F.col("a.href").alias("href"), text.alias("text"))


def extract_report_links(pages: DataFrame) -> DataFrame:
    """Every spreadsheet link of every page with its cleaned text: (page_id, pos, href, text).

    Tags part words here, so that labels set side by side stay readable.
    """
    return page_anchors(pages, tag_text=" ").select("page_id", "pos", "href", "text")


def find_report_link(pages: DataFrame) -> DataFrame:
    """Per page: the first spreadsheet link that looks like the score report, or ``missing``.

    ``distinct_hrefs`` counts the distinct matching hrefs (several mean the
    page lists more than one candidate; the first is used).
    """
    links = page_anchors(pages)
    matching = links.filter(F.col("text").rlike(REPORT_TEXT_PATTERN) | F.col("href").rlike(REPORT_HREF_PATTERN))
    chosen = matching.groupBy("page_id").agg(
        F.min_by(F.struct("href", "text"), "pos").alias("_first"),
        F.count_distinct("href").alias("distinct_hrefs"))
    ids = pages.select(F.col("page_id").alias("_pid"), F.col("url").alias("_page_url"))
    joined = ids.join(chosen, ids["_pid"] == chosen["page_id"], "left")
    href = F.col("_first.href")
    return joined.select(
        F.col("_pid").alias("page_id"),
        F.when(href.isNotNull(), F.lit("found")).otherwise(F.lit("missing")).alias("status"),
        href.alias("href"),
        F.when(href.isNotNull(), resolve_url(F.col("_page_url"), href)).alias("url"),
        F.col("_first.text").alias("link_text"),
        F.coalesce(F.col("distinct_hrefs"), F.lit(0)).cast("long").alias("distinct_hrefs"))


PDF_WORDS = r"(?i)food|retail|inspection"


def find_pdf_report(pages: DataFrame) -> DataFrame:
    """Per page, the first link to an inspection report in PDF form, with its period and archive name.

    The period is the one named in the file, else the day the page was
    fetched; the archive name carries the time of fetching. Pages without such a
    link have NULLs.
    """
    links = page_anchors(pages, spreadsheets_only=False)
    matching = links.filter(F.col("href").endswith(".pdf") & F.col("href").rlike(PDF_WORDS))
    first = matching.groupBy("page_id").agg(F.min_by("href", "pos").alias("href"))
    rows = pages.select("page_id", F.col("url").alias("page_url"), "fetched_at").join(first, "page_id", "left")
    named = url_fields(F.col("page_url"), F.regexp_extract("href", r"^([^?#]*)", 1), F.col("fetched_at"))
    found = rows.withColumn("named", F.when(F.col("href").isNotNull(), named))
    return found.select("page_id", "href", F.when(F.col("href").isNotNull(), resolve_url(F.col("page_url"), F.col("href")))
                        .alias("url"), F.col("named.name").alias("file_name"), "named.period", "named.version_name")


def discover_report_urls(media: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """Distinct spreadsheet URLs of the media catalogue that look like inspection data.

    When none passes and a ``fallback`` table of known report URLs
    (``source_url``) is given, its distinct URLs are used instead; the
    choice is a scalar count evaluated inside the plan.
    """
    url = F.col("source_url")
    keep = is_report_file(url) & _mentions(url, DATA_WORDS) & ~_mentions(url, GUIDANCE_WORDS)
    found = media.filter(keep).select("source_url").distinct()
    if fallback is None:
        return found
    none_found = found.agg(F.count(F.lit(1))).scalar() == 0
    return found.unionByName(fallback.select("source_url").distinct().filter(none_found))
