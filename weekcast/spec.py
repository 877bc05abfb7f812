"""Column roles and configuration of the weekly customer-by-SKU panel.

A panel holds one row per (customer, SKU, week).  Every operator in the
package refers to columns through the names defined here, so the roles are
stated once: row identity, static attributes, same-week behaviour (never a
model input, because it is unknown at scoring time) and the four targets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ID = "ID"
WEEK = "week_start"
CUSTOMER = "customer_id"
SKU = "product_unit_variant_id"
PAIR = (CUSTOMER, SKU)
PAIR_WEEK = (CUSTOMER, SKU, WEEK)

# Static attributes in panel order; customer_created_at feeds tenure only.
STATIC_COLS = (
    CUSTOMER,
    SKU,
    "product_id",
    "product_grade_variant_id",
    "grade_name",
    "unit_name",
    "selling_price",
    "customer_category",
    "customer_status",
    "customer_created_at",
)

QTY = "qty_this_week"
ORDERS = "num_orders_week"
SPEND = "spend_this_week"
PURCHASED = "purchased_this_week"
BEHAVIOUR_COLS = (QTY, ORDERS, SPEND, PURCHASED)

TARGET_P1 = "Target_purchase_next_1w"
TARGET_Q1 = "Target_qty_next_1w"
TARGET_P2 = "Target_purchase_next_2w"
TARGET_Q2 = "Target_qty_next_2w"
TARGET_COLS = (TARGET_P1, TARGET_Q1, TARGET_P2, TARGET_Q2)
PURCHASE_TARGETS = (TARGET_P1, TARGET_P2)
QTY_TARGETS = (TARGET_Q1, TARGET_Q2)
HORIZONS = {"1w": (TARGET_P1, TARGET_Q1), "2w": (TARGET_P2, TARGET_Q2)}

CATEGORICAL_COLS = ("grade_name", "unit_name", "customer_category", "customer_status")

# The typed panel as exported: 20 columns in this order.
PANEL_SCHEMA = T.StructType(
    [
        T.StructField(ID, T.StringType()),
        T.StructField(WEEK, T.DateType()),
        T.StructField(CUSTOMER, T.LongType()),
        T.StructField(SKU, T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_grade_variant_id", T.LongType()),
        T.StructField("grade_name", T.StringType()),
        T.StructField("unit_name", T.StringType()),
        T.StructField("selling_price", T.DoubleType()),
        T.StructField("customer_category", T.StringType()),
        T.StructField("customer_status", T.StringType()),
        T.StructField("customer_created_at", T.TimestampNTZType()),
        T.StructField(QTY, T.DoubleType()),
        T.StructField(ORDERS, T.DoubleType()),
        T.StructField(SPEND, T.DoubleType()),
        T.StructField(PURCHASED, T.IntegerType()),
        T.StructField(TARGET_P1, T.IntegerType()),
        T.StructField(TARGET_Q1, T.DoubleType()),
        T.StructField(TARGET_P2, T.IntegerType()),
        T.StructField(TARGET_Q2, T.DoubleType()),
    ]
)
PANEL_COLS = tuple(f.name for f in PANEL_SCHEMA.fields)

# Scoring rows: the panel without price, behaviour and targets.
SCORING_COLS = (
    ID,
    WEEK,
    CUSTOMER,
    SKU,
    "product_id",
    "product_grade_variant_id",
    "grade_name",
    "unit_name",
    "customer_category",
    "customer_status",
    "customer_created_at",
)

PREDICTION_COLS = (ID, TARGET_P1, TARGET_Q1, TARGET_P2, TARGET_Q2)

# Value returned for "no purchase / no history yet" in recency columns.
NEVER = 999.0
# Added to denominators of share features.
RATIO_EPS = 1e-3
# Probabilities are kept inside (PROB_FLOOR, 1 - PROB_FLOOR).
PROB_FLOOR = 1e-6


@dataclass(frozen=True)
class FeatureConfig:
    """Trailing window lengths, in rows of a pair's series."""

    windows: tuple[int, ...] = (2, 4, 8, 16)


DEFAULT_CONFIG = FeatureConfig()


def lag_cols() -> list[str]:
    return ["lag1_qty", "lag1_orders", "lag1_spend", "lag1_purchased"]


def rolling_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    out: list[str] = []
    for w in cfg.windows:
        out += [f"roll{w}_qty_sum", f"roll{w}_purch_cnt", f"roll{w}_spend_sum"]
    return out


RECENCY_COLS = ["week_index", "last_purchase_week_index", "weeks_since_last_purchase"]
CUSTOMER_LAG_COLS = [
    "cust_qty_sum_lag1",
    "cust_spend_sum_lag1",
    "cust_orders_sum_lag1",
    "cust_sku_purchased_cnt_lag1",
]
SKU_LAG_COLS = [
    "sku_qty_sum_lag1",
    "sku_spend_sum_lag1",
    "sku_cust_purchase_cnt_lag1",
    "sku_cust_active_cnt_lag1",
]
LAG_SHARE_COLS = [
    "aff_lag1_qty_cust_share",
    "aff_lag1_spend_cust_share",
    "aff_lag1_qty_sku_share",
    "aff_lag1_spend_sku_share",
]


def rate_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    return [f"roll{w}_purch_rate" for w in cfg.windows]


def rolling_share_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    out: list[str] = []
    for w in cfg.windows:
        out += [f"aff_roll{w}_qty_cust_share", f"aff_roll{w}_qty_sku_share"]
    return out


def history_feature_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    """Derived columns of the training feature table, in output order."""
    return (
        ["customer_age_weeks"]
        + lag_cols()
        + rolling_cols(cfg)
        + RECENCY_COLS
        + CUSTOMER_LAG_COLS
        + SKU_LAG_COLS
        + LAG_SHARE_COLS
        + rate_cols(cfg)
        + rolling_share_cols(cfg)
    )


def train_feature_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    """All columns of the training feature table (60 with the default windows)."""
    return [ID, WEEK, *STATIC_COLS, *TARGET_COLS, *history_feature_cols(cfg)]


def model_input_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    """Model inputs in training order: no row identity, creation time or targets."""
    drop = {ID, WEEK, "customer_created_at", *TARGET_COLS}
    return [c for c in train_feature_cols(cfg) if c not in drop]
