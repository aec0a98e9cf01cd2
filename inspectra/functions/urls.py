"""URL column expressions: resolving links against the page they appear on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The generic URI layout: scheme, authority, path, query, fragment.
URI_PATTERN = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(\?[^#]*)?(#.*)?$"
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, URI_PATTERN, group)


def remove_dot_segments(path: Column) -> Column:
    """A path with ``.`` and ``..`` segments resolved, as URL resolution requires."""
    segs = F.split(path, "/", -1)
    empty = F.array().cast("array<string>")

    def step(acc, s):
        popped = F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        return F.when(s == ".", acc).when(s == "..", popped).otherwise(F.concat(acc, F.array(s)))

    kept = F.aggregate(segs, empty, step)
    last = F.element_at(segs, -1)
    trailing = F.when(last.isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.array_join(kept, "/"), trailing)


def resolve_url(base: Column, ref: Column) -> Column:
    """``ref`` resolved against the absolute URL ``base`` (RFC 3986, section 5.2)."""
    scheme = _part(base, 1)
    authority = _part(base, 2)
    bpath = _part(base, 3)
    bquery = _part(base, 4)
    origin = F.concat(scheme, F.lit("://"), authority)
    ref_nofrag = F.regexp_extract(ref, r"^([^#]*)", 1)
    ref_path = F.regexp_extract(ref_nofrag, r"^([^?]*)", 1)
    ref_rest = F.substring(ref, F.length(ref_path) + 1, 1 << 30)
    directory = F.regexp_extract(bpath, r"^(.*/)", 1)
    merged = F.when((authority != "") & (bpath == ""), F.concat(F.lit("/"), ref_path)) \
        .otherwise(F.concat(directory, ref_path))
    return (F.when(ref.rlike(SCHEME_PATTERN), ref)
            .when(ref.startswith("//"), F.concat(scheme, F.lit(":"), ref))
            .when(ref.startswith("/"), F.concat(origin, remove_dot_segments(ref_path), ref_rest))
            .when(ref == "", F.concat(origin, bpath, bquery))
            .when(ref.startswith("?"), F.concat(origin, bpath, ref))
            .when(ref.startswith("#"), F.concat(origin, bpath, bquery, ref))
            .otherwise(F.concat(origin, remove_dot_segments(merged), ref_rest)))


# A reporting period written in a report's file name, e.g. ``06.2024-06.2025``.
PERIOD_PATTERN = r"(\d{2}\.\d{4}-\d{2}\.\d{4})"


def url_fields(page_url: Column, href: Column, run_ts: Column) -> Column:
    """Names derived from a link: a struct of

    * ``url``: ``href`` resolved against ``page_url``;
    * ``name``: the text after the URL's last slash;
    * ``archive_key``: ``<year>-<month>_<name>`` from the two path segments
      after ``/uploads/`` (media-library URLs reuse names across months),
      else the name;
    * ``version_name``: the name with ``_YYYYMMDD_HHMMSS`` of ``run_ts``
      before its extension;
    * ``period``: a ``MM.YYYY-MM.YYYY`` period in the name, else the run date.
    """
    url = resolve_url(page_url, href)
    name = F.regexp_extract(url, r"([^/]*)$", 1)
    after = F.regexp_extract(url, r"/uploads/([^/]+)/([^/]+)/", 0)
    year = F.regexp_extract(url, r"/uploads/([^/]+)/([^/]+)/", 1)
    month = F.regexp_extract(url, r"/uploads/([^/]+)/([^/]+)/", 2)
    archive = F.when(after != "", F.concat(year, F.lit("-"), month, F.lit("_"), name)).otherwise(name)
    stem = F.regexp_extract(name, r"^(.+?)(\.[^.]*)?$", 1)
    ext = F.regexp_extract(name, r"^(.+?)(\.[^.]*)?$", 2)
    version = F.concat(stem, F.lit("_"), F.date_format(run_ts, "yyyyMMdd_HHmmss"), ext)
    period = F.regexp_extract(name, PERIOD_PATTERN, 1)
    return F.struct(url.alias("url"), name.alias("name"), archive.alias("archive_key"),
                    version.alias("version_name"),
                    F.when(period != "", period).otherwise(F.date_format(run_ts, "yyyy-MM-dd")).alias("period"))
