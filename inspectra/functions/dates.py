"""Date parsing for report cells written in several formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import clean_text

# The date layouts that appear in the source reports, tried in this order.
# Impossible dates (2024-02-30) and anything else parse to NULL.
DATE_FORMATS = ["d-MMM-yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy"]


def mixed_date(c) -> Column:
    """Parse each value in whichever known format fits; NULL if none does.

    The formats are told apart by characters only one of them can contain
    (a colon, a slash, a month name), so each value is parsed exactly once
    instead of failing through the list; the result is the same as trying
    the formats in order.
    """
    return parse_date(clean_text(c))


def parse_date(t) -> Column:
    """``mixed_date`` for text that is already cleaned."""
    day_month_name, iso, iso_time, us = DATE_FORMATS
    return (F.when(t.contains(":"), F.try_to_date(t, iso_time))
            .when(t.contains("/"), F.try_to_date(t, us))
            .when(t.rlike("[A-Za-z]"), F.try_to_date(t, day_month_name))
            .otherwise(F.try_to_date(t, iso)))


def iso_date(c) -> Column:
    """A date written back as ``yyyy-MM-dd`` text."""
    return F.date_format(c, "yyyy-MM-dd")
