"""Post-processing of model outputs: clipping, flooring and two-stage quantities.

Null and NaN pass through unchanged: ``when`` chains are used instead of
``greatest``/``least``, which would turn null into the bound and let NaN win.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekcast import spec


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def clip_probability(p: str | Column, floor: float = spec.PROB_FLOOR) -> Column:
    """Keep a probability inside [floor, 1 - floor]; no thresholding."""
    p = _c(p)
    return (
        F.when(F.isnan(p), p)
        .when(p < floor, F.lit(floor))
        .when(p > 1.0 - floor, F.lit(1.0 - floor))
        .otherwise(p)
        .cast("double")
    )


def floor_quantity(q: str | Column) -> Column:
    """Negative quantities become 0."""
    q = _c(q)
    return F.when(F.isnan(q), q).when(q < 0, F.lit(0.0)).otherwise(q).cast("double")


def two_stage_quantity(p: str | Column, log_qty: str | Column, log_scale: bool = True) -> Column:
    """Expected quantity ``max(0, p * (exp(log_qty) - 1))`` of a buyer-only model.

    With ``log_scale=False`` the conditional model predicts quantities directly.
    """
    cond = F.expm1(_c(log_qty)) if log_scale else _c(log_qty)
    return floor_quantity(_c(p) * cond)


def mean_of(cols: list[Column]) -> Column:
    """Row-wise mean of several model outputs; null if any input is null."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return (total / F.lit(float(len(cols)))).cast("double")
