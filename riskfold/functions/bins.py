"""Equal-width histogram bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Widen a zero-width range to value - 0.5 .. value + 0.5."""
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi))


def bin_index(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``value``; bins are half-open, the last includes ``hi``.

    Null for a null value (``greatest`` and ``least`` would skip the null).
    """
    width = (hi - lo) / bins
    raw = F.floor((value - lo) / width).cast("int") + 1
    return F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def bin_edges(lo: Column, hi: Column, b: Column, bins: int) -> tuple[Column, Column]:
    width = (hi - lo) / bins
    return lo + (b - 1) * width, lo + b * width
