"""Violation-code parsing.

A violations cell holds space-separated codes, sometimes with a sub-item
(``21/2``), a ``0`` placeholder, or junk. Two readings are used: the lenient
one keeps every token as text; the strict one keeps digit tokens only and
drops leading zeros so they can be checked against the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def codes_lenient(c) -> Column:
    """Tokens split on white space, text before the first ``/``, without ``''``/``'0'``.

    Order and repeats are kept. A NULL cell gives a NULL array.
    """
    tokens = F.regexp_extract_all(_col(c), F.lit(r"\S+"), 0)
    heads = F.transform(tokens, lambda t: F.substring_index(t, "/", 1))
    return F.filter(heads, lambda t: (t != "") & (t != "0"))


def codes_strict(c) -> Column:
    """Lenient tokens made only of ASCII digits, leading zeros removed."""
    digits = F.filter(codes_lenient(c), lambda t: t.rlike(r"^[0-9]+$"))
    stripped = F.transform(digits, lambda t: F.regexp_replace(t, r"^0+", ""))
    return F.filter(stripped, lambda t: t != "")


def code_number(c) -> Column:
    """A code read as a number and written as integer text (``07``, ``7.0`` -> ``7``)."""
    d = _col(c).try_cast("double")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(9.0e18))
    return F.when(finite, d.cast("long").cast("string"))
