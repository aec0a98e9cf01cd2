"""Typed readings of raw report cells: permits, inspection types, scores, row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import clean_text, trim_ws

# Inspection types written as numbers in older reports.
TYPE_NAMES = {1: "REGULAR", 2: "FOLLOWUP", 3: "COMPLAINT"}

# Feeds in priority order: live scrapes come before backfilled history.
FEED_PRIORITY = ["live", "history"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Plain decimal numbers as written in reports. Testing the shape first keeps
# failing casts (which are slow) off the hot path.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def number(t) -> Column:
    """Numeric value of already-cleaned text, NULL when it is not a number."""
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_number(c) -> Column:
    """Numeric value of a cell, NULL when not a number (``nan`` is NULL, not NaN)."""
    return number(clean_text(c))


def to_id(c) -> Column:
    """Identifier as integer text (``123.0`` -> ``123``); NULL when not numeric."""
    d = to_number(c)
    ok = d.isNotNull() & (F.abs(d) < F.lit(9.0e18))
    return F.when(ok, d.cast("long").cast("string"))


def valid_permit(c) -> Column:
    """A permit is usable when, trimmed, it is all ASCII digits."""
    return digits_only(clean_text(c))


def digits_only(t) -> Column:
    """True when already-cleaned text is all ASCII digits (NULL gives false)."""
    return F.coalesce(t.rlike(r"^[0-9]+$"), F.lit(False))


def is_header_permit(c) -> Column:
    """A repeated page header carries the column title in the permit cell."""
    return F.coalesce(trim_ws(c) == "Permit #", F.lit(False))


def inspection_type(c) -> Column:
    """Numbers are truncated and named (1 REGULAR, 2 FOLLOWUP, 3 COMPLAINT, else TYPE_n).

    Text is upper-cased; blanks are NULL.
    """
    return type_name(clean_text(c))


def type_name(t) -> Column:
    """``inspection_type`` for text that is already cleaned."""
    d = number(t)
    numeric = d.isNotNull() & (F.abs(d) < F.lit(9.0e18))
    n = d.cast("long")
    named = F.when(n == 1, F.lit(TYPE_NAMES[1])) \
        .when(n == 2, F.lit(TYPE_NAMES[2])) \
        .when(n == 3, F.lit(TYPE_NAMES[3])) \
        .otherwise(F.concat(F.lit("TYPE_"), n.cast("string")))
    return F.when(numeric, named).otherwise(F.upper(t))


def feed_rank(c) -> Column:
    """0 for live rows, 1 for history rows, 2 for anything else."""
    f = F.lower(trim_ws(c))
    return F.when(f == FEED_PRIORITY[0], F.lit(0)).when(f == FEED_PRIORITY[1], F.lit(1)).otherwise(F.lit(2))


def row_order(feed, scrape_date, source_file, row_no) -> Column:
    """Total order of report lines: live before history, then scrape date, file, line.

    Spark tables have no row order, so this struct is carried with every row
    and used wherever a "first" or "latest" row must be chosen.
    """
    return F.struct(
        feed_rank(feed).alias("feed_rank"),
        _col(scrape_date).alias("scrape_date"),
        _col(source_file).alias("source_file"),
        _col(row_no).alias("row_no"),
    )
