"""Models on a planted signal built in the test: each pair buys a fixed
quantity every 2, 3 or 4 weeks, so the next purchase is predictable."""

import datetime as dt
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast import spec
from weekcast.plans.forecasting import method_choice

N_PAIRS, N_WEEKS = 200, 32
START = dt.date(2024, 1, 1)


def planted_panel(spark):
    rows = []
    for pair in range(N_PAIRS):
        cust, sku, period, qty = 1000 + pair // 4, 10 + pair % 4, 2 + pair % 3, float(1 + pair % 7)
        buys = [(w + pair) % period == 0 for w in range(N_WEEKS + 2)]
        for w in range(N_WEEKS):
            week = START + dt.timedelta(days=7 * w)
            q = qty if buys[w] else 0.0
            n1 = qty if buys[w + 1] else 0.0
            n2 = n1 + (qty if buys[w + 2] else 0.0)
            rows.append((
                f"{cust}_{sku}_{week}", week, cust, sku, sku, sku, "A", "kg", 2.0, "shop", "active", None,
                q, 1.0 if q else 0.0, 2 * q, int(q > 0), int(n1 > 0), n1, int(n2 > 0), n2,
            ))
    return spark.createDataFrame(rows, spec.PANEL_SCHEMA)


def test_method_choice_is_strict(spark):
    df = spark.createDataFrame(
        [(2.0, 1.0, 1.0, 1.0, 2.0, 1.0, 1.0, 1.0)],
        "Target_qty_next_1w double, Target_qty_next_1w__pred double, Target_purchase_next_1w__pred double, "
        "cond_1w__pred double, Target_qty_next_2w double, Target_qty_next_2w__pred double, "
        "Target_purchase_next_2w__pred double, cond_2w__pred double",
    ).withColumn("cond_1w__pred", F.log1p(F.lit(1.0))).withColumn("cond_2w__pred", F.log1p(F.lit(2.0)))
    got = {r.horizon: r for r in method_choice(df).collect()}
    assert got["1w"].direct_mae == pytest.approx(got["1w"].two_stage_mae) and got["1w"].use_two_stage is False
    assert got["2w"].two_stage_mae < got["2w"].direct_mae and got["2w"].use_two_stage is True


def test_horizon_without_conditional_model_stays_direct(spark):
    row = {c: 1.0 for c in (*spec.TARGET_COLS, *[f"{t}__pred" for t in spec.TARGET_COLS], "cond_2w__pred")}
    got = {r.horizon: r for r in method_choice(spark.createDataFrame([row])).collect()}
    assert got["1w"].two_stage_mae is None and got["1w"].use_two_stage is False
    assert got["2w"].two_stage_mae == pytest.approx(math.e - 2)


def noisy_rows(spark, n=6_000):
    """Rows whose label depends on one feature; made up for the tests of single models."""
    rows = spark.range(n).select(
        (F.col("id") % 500).alias(spec.CUSTOMER), F.floor(F.col("id") / 500).alias(spec.SKU), (F.col("id") % 10).cast("int").alias("day"),
        ((F.col("id") * 37) % 101 / 10.0).alias("selling_price"), F.when(F.col("id") % 3 == 0, "A").when(F.col("id") % 3 == 1, "B").alias("grade_name"),
        F.rand(3).alias("noise"),
    )
    amount = F.when(F.col("selling_price") > 6, 4.0).otherwise(1.0) * F.when(F.col("grade_name") == "A", 2.0).otherwise(1.0)
    return rows.withColumn("amount", amount + F.floor(F.col("noise") * 3)).withColumn("flag", (F.col("noise") * 10 < amount).cast("int"))


INPUTS = ["selling_price", "grade_name", "noise_free"]  # the last one is missing and counts as 0
