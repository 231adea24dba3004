"""Scores from latent factor vectors.

A vector is usable when it is non-null and non-empty. A user-item pair is
scorable when both vectors are usable and of equal length; its score is the
double-precision dot product, with NaN counted as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable(v: Column | str) -> Column:
    """Non-null and non-empty."""
    v = _col(v)
    return F.coalesce(F.size(v) > 0, F.lit(False))


def is_current(v: Column | str, length: int) -> Column:
    """Of the current model's length, with finite values only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = _col(v)
    return F.coalesce((F.size(v) == length) & F.forall(v, finite), F.lit(False))


def vector_length(v: Column | str) -> Column:
    """Length of a usable vector, else null."""
    v = _col(v)
    return F.when(is_usable(v), F.size(v))


def is_scorable(a: Column | str, b: Column | str) -> Column:
    """Both vectors usable and of equal length: a cheap test to filter on
    before computing any dot product."""
    a, b = _col(a), _col(b)
    return is_usable(a) & is_usable(b) & (F.size(a) == F.size(b))


def dot(a: Column | str, b: Column | str) -> Column:
    """Sequential double dot product; null unless both sides are usable and of
    equal length. Elements are widened to double before multiplying."""
    a, b = _col(a), _col(b)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(is_scorable(a, b), total)


def dot_or_zero(a: Column | str, b: Column | str) -> Column:
    """Dot product with NaN counted as 0; null when the pair is not scorable."""
    d = dot(a, b)
    return F.nanvl(d, F.lit(0.0))
