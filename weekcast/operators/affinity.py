"""Share and rate features built from already-lagged inputs.

Each feature is added only when its inputs are present, so the same
functions serve training rows and point-in-time scoring rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast import spec
from weekcast.functions.ratios import safe_ratio


def lag_share_exprs(cols: set[str]) -> dict[str, Column]:
    pairs = [
        ("lag1_qty", "cust_qty_sum_lag1", "aff_lag1_qty_cust_share"),
        ("lag1_spend", "cust_spend_sum_lag1", "aff_lag1_spend_cust_share"),
        ("lag1_qty", "sku_qty_sum_lag1", "aff_lag1_qty_sku_share"),
        ("lag1_spend", "sku_spend_sum_lag1", "aff_lag1_spend_sku_share"),
    ]
    return {name: safe_ratio(n, d) for n, d, name in pairs if {n, d} <= cols}


def rate_exprs(cols: set[str], cfg: spec.FeatureConfig = spec.DEFAULT_CONFIG) -> dict[str, Column]:
    """Purchases in the previous ``w`` rows over ``w``, even for shorter series."""
    return {
        f"roll{w}_purch_rate": F.col(f"roll{w}_purch_cnt").cast("double") / F.lit(float(w))
        for w in cfg.windows
        if f"roll{w}_purch_cnt" in cols
    }


def rolling_share_exprs(
    cols: set[str], cfg: spec.FeatureConfig = spec.DEFAULT_CONFIG
) -> dict[str, Column]:
    """A ``w``-row quantity over a one-week total, so values above 1 are expected."""
    out: dict[str, Column] = {}
    for w in cfg.windows:
        num = f"roll{w}_qty_sum"
        if num not in cols:
            continue
        if "cust_qty_sum_lag1" in cols:
            out[f"aff_roll{w}_qty_cust_share"] = safe_ratio(num, "cust_qty_sum_lag1")
        if "sku_qty_sum_lag1" in cols:
            out[f"aff_roll{w}_qty_sku_share"] = safe_ratio(num, "sku_qty_sum_lag1")
    return out


def add_affinity(df: DataFrame, cfg: spec.FeatureConfig = spec.DEFAULT_CONFIG) -> DataFrame:
    """Add lag shares, purchase rates and rolling shares (replacing any present)."""
    cols = set(df.columns)
    exprs = {**lag_share_exprs(cols), **rate_exprs(cols, cfg), **rolling_share_exprs(cols, cfg)}
    return df.withColumns(exprs)
