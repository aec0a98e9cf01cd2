"""Presentation scales: score bands, diverging colour positions, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score band thresholds: at least GOOD is "good", at least OK is "ok".
BAND_GOOD = 97.0
BAND_OK = 90.0

# Diverging scales (low, middle, high) for map colours.
SCORE_SCALE = (88.0, 96.0, 100.0)
GAP_SCALE = (-6.0, 0.0, 6.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_band(c) -> Column:
    """``good`` for >= 97, ``ok`` for >= 90, ``bad`` otherwise, ``''`` for NULL."""
    s = _col(c)
    return F.when(s.isNull(), F.lit("")).when(s >= BAND_GOOD, F.lit("good")) \
        .when(s >= BAND_OK, F.lit("ok")).otherwise(F.lit("bad"))


def diverging_scale(c, lo: float, mid: float, hi: float) -> Column:
    """Piecewise linear: lo -> 0, mid -> 0.5, hi -> 1, clamped to [0, 1]; NULL stays NULL."""
    v = _col(c)
    t = F.when(v <= mid, (v - lo) / F.lit(mid - lo) * 0.5) \
        .otherwise(0.5 + (v - mid) / F.lit(hi - mid) * 0.5)
    clamped = F.when(t < 0.0, F.lit(0.0)).when(t > 1.0, F.lit(1.0)).otherwise(t)
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(clamped)


def published(c, places: int) -> Column:
    """A value rounded for publication (half away from zero)."""
    return F.round(_col(c), places)
