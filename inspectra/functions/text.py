"""Text cleaning expressions shared by every reader.

Source files are spreadsheets exported through several tools, so "missing"
shows up as NULL, empty text, or leaked placeholder strings. All of these
become NULL; other text is trimmed of surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that mean "no value" when they are the whole (trimmed)
# cell, compared with exact case.
BLANK_TOKENS = ["", "nan", "None", "NaT", "<NA>"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends of a cell.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c) -> Column:
    """Trimmed text, or NULL when the cell is blank or a placeholder."""
    t = trim_ws(c)
    return F.when(t.isin(BLANK_TOKENS), F.lit(None).cast("string")).otherwise(t)


def is_blank(c) -> Column:
    """True when ``clean_text`` would give NULL."""
    return clean_text(c).isNull()


def collapse_ws(c) -> Column:
    """Runs of white space become one space; ends are trimmed."""
    return trim_ws(F.regexp_replace(_col(c), r"\s+", " "))


def zip5(c) -> Column:
    """The first run of five digits, else NULL (``46107.0`` -> ``46107``)."""
    z = F.regexp_extract(_col(c), r"(\d{5})", 1)
    return F.when(z == "", F.lit(None).cast("string")).otherwise(z)


def establishment_type(c) -> Column:
    """Cleaned establishment type; a number written as ``605.0`` loses the ``.0``."""
    return F.regexp_replace(clean_text(c), r"\.0$", "")


def blank_to_empty(c) -> Column:
    """NULL becomes ``''`` (used for published text fields)."""
    return F.coalesce(_col(c), F.lit(""))
