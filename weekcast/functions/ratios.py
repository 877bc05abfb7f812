"""Guarded ratios used by the share features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekcast import spec


def safe_ratio(num: str | Column, den: str | Column, eps: float = spec.RATIO_EPS) -> Column:
    """``num / (den + eps)`` when ``den > 0``; 0 when it is null or not positive.

    A null numerator counts as 0, so the result is never null.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return (
        F.when(d > 0, F.coalesce(n.cast("double"), F.lit(0.0)) / (d.cast("double") + F.lit(eps)))
        .otherwise(F.lit(0.0))
        .cast("double")
    )
