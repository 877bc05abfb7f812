"""Leakage-safe history of each (customer, SKU) series.

All features here look only at a pair's *earlier* rows: lags, trailing sums
and the last purchase week.  Windows count rows, not calendar weeks, so after
a gap the previous row is the last observed one.

Every expression shares one window specification, so Spark plans a single
Exchange (hash of customer and SKU), a single Sort and a single Window
operator for all of them.  A pair holds at most one row per week, so no
window partition grows with the number of customers or SKUs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast import spec
from weekcast.functions.calendar import week_index


def pair_window() -> Window:
    return Window.partitionBy(*spec.PAIR).orderBy(spec.WEEK)


def lag_exprs() -> list[Column]:
    w = pair_window()
    return [
        F.lag(spec.QTY, 1).over(w).cast("double").alias("lag1_qty"),
        F.lag(spec.ORDERS, 1).over(w).cast("double").alias("lag1_orders"),
        F.lag(spec.SPEND, 1).over(w).cast("double").alias("lag1_spend"),
        F.lag(spec.PURCHASED, 1).over(w).cast("int").alias("lag1_purchased"),
    ]


def rolling_exprs(cfg: spec.FeatureConfig = spec.DEFAULT_CONFIG) -> list[Column]:
    """Sums over the previous ``w`` rows; null when none of them has a value."""
    out: list[Column] = []
    for w in cfg.windows:
        frame = pair_window().rowsBetween(-w, -1)
        out += [
            F.sum(spec.QTY).over(frame).cast("double").alias(f"roll{w}_qty_sum"),
            F.sum(spec.PURCHASED).over(frame).cast("bigint").alias(f"roll{w}_purch_cnt"),
            F.sum(spec.SPEND).over(frame).cast("double").alias(f"roll{w}_spend_sum"),
        ]
    return out


def recency_exprs() -> list[Column]:
    """Week index, last earlier purchase week and weeks since it (999 if none)."""
    earlier = pair_window().rowsBetween(Window.unboundedPreceding, -1)
    wi = week_index()
    last = F.max(F.when(F.col(spec.PURCHASED) == 1, wi)).over(earlier).cast("int")
    return [
        wi.alias("week_index"),
        last.alias("last_purchase_week_index"),
        F.coalesce((wi - last).cast("double"), F.lit(spec.NEVER)).alias("weeks_since_last_purchase"),
    ]


def add_pair_history(panel: DataFrame, cfg: spec.FeatureConfig = spec.DEFAULT_CONFIG) -> DataFrame:
    """Append lags, trailing sums and recency to a canonical panel."""
    return panel.select("*", *lag_exprs(), *rolling_exprs(cfg), *recency_exprs())
