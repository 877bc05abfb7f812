"""Training features: the 60-column table of static columns, targets and
leakage-safe history for every (customer, SKU, week) of the panel.

Plan shape:

1. The raw rows move once, to their customer's partition. ``canonical_panel``
   reduces them there to one row per key, which is stored in buckets by customer.
2. Customer-week and SKU-week totals, aggregated map-side from the few stored
   columns that they need and lagged on the small totals tables.
3. Pair lags, trailing sums, recency and the join with the customer's totals
   all take place in the customer's bucket, so no row moves again.
4. SKU totals are joined last. They go to every task unless they are large.
5. Shares and rates as plain projections.

Same-week behaviour columns never reach the output; they are only read
through lags and trailing frames that end at the previous row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast import spec
from weekcast.functions.calendar import customer_age_weeks
from weekcast.operators import week_totals
from weekcast.operators.affinity import add_affinity
from weekcast.operators.pair_history import add_pair_history, lag_exprs, recency_exprs, rolling_exprs
from weekcast.session import materialize, materialize_grouped
from weekcast.sources.panel import CANONICAL_PANEL_SQL, canonical_panel, read_canonical_panel, read_panel, task_count

ROW_KEY = [spec.ID, spec.CUSTOMER, spec.SKU, spec.WEEK]


def pair_history_rows(canonical: DataFrame, cfg: spec.FeatureConfig = spec.DEFAULT_CONFIG) -> DataFrame:
    """Canonical rows with what depends on their own pair and customer account only."""
    return add_pair_history(canonical, cfg).withColumn("customer_age_weeks", customer_age_weeks())


def feature_rows(panel: DataFrame, cfg: spec.FeatureConfig = spec.DEFAULT_CONFIG, parts: int | None = None) -> DataFrame:
    """Canonical panel rows with every history feature appended.

    The canonical rows are stored once; the main rows and both weekly-totals
    branches read that table. The result is partitioned by customer and
    ordered by pair and week, as its histories are, so joins on these keys
    don't move it again. Two results lie alike if they have the same number of
    ``parts``, which otherwise depends on the size of ``panel``.
    """
    parts = parts or task_count(panel)
    canonical = canonical_panel(panel.repartition(parts, spec.CUSTOMER))
    stored = materialize_grouped(canonical, spec.CUSTOMER, parts, "canonical-panel")
    rows = pair_history_rows(stored, cfg)
    return add_affinity(week_totals.attach_week_lags(rows, stored), cfg)


def build_train_features(
    panel: DataFrame, cfg: spec.FeatureConfig = spec.DEFAULT_CONFIG, parts: int | None = None
) -> DataFrame:
    """The training feature table in its fixed column order.

    Null features stay null here; filling happens where rows meet a model.
    """
    return feature_rows(panel, cfg, parts).select(*spec.train_feature_cols(cfg))


# -- jobs over a data folder -------------------------------------------------


def train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_train_features(read_panel(spark, data_dir))


def pair_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-row quantity, orders, spend and purchase flag per pair week."""
    canonical = read_canonical_panel(spark, data_dir)
    return canonical.select(*ROW_KEY, *lag_exprs())


def pair_rolling_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing sums over each pair's previous 2, 4, 8 and 16 rows."""
    canonical = read_canonical_panel(spark, data_dir)
    return canonical.select(*ROW_KEY, *rolling_exprs())


def purchase_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week index, last earlier purchase week and weeks since it."""
    canonical = read_canonical_panel(spark, data_dir)
    return canonical.select(*ROW_KEY, *recency_exprs())


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week index and customer tenure in weeks for every canonical panel row."""
    from weekcast.functions.calendar import week_index

    canonical = read_canonical_panel(spark, data_dir)
    return canonical.select(
        *ROW_KEY,
        week_index().alias("week_index"),
        customer_age_weeks().alias("customer_age_weeks"),
    )


def customer_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and week, totals across all SKUs."""
    return week_totals.customer_week_totals(read_canonical_panel(spark, data_dir))


def sku_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU and week, totals across all customers and active customers."""
    return week_totals.sku_week_totals(read_canonical_panel(spark, data_dir))


def _stored_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and behaviour of the canonical rows, for plans that read them twice."""
    rows = read_canonical_panel(spark, data_dir).select(*ROW_KEY, *spec.BEHAVIOUR_COLS)
    return materialize(rows, "measures")


def customer_week_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row with its customer's totals of the previous observed week."""
    rows = _stored_measures(spark, data_dir)
    keys = rows.select(*ROW_KEY)
    return week_totals.join_customer_lags(keys, week_totals.customer_week_totals(rows))


def sku_week_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row with its SKU's totals of the previous observed week."""
    rows = _stored_measures(spark, data_dir)
    return week_totals.join_sku_lags(rows.select(*ROW_KEY), week_totals.sku_week_totals(rows))


def affinity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of the previous row's quantity and spend in last week's totals."""
    rows = feature_rows(read_panel(spark, data_dir))
    return rows.select(*ROW_KEY, *spec.LAG_SHARE_COLS)


def purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases in each pair's previous w rows divided by w."""
    canonical = read_canonical_panel(spark, data_dir)
    rows = add_affinity(canonical.select(*ROW_KEY, *rolling_exprs()))
    return rows.select(*ROW_KEY, *spec.rate_cols())


def rolling_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing w-row quantity over last week's customer and SKU totals."""
    rows = feature_rows(read_panel(spark, data_dir))
    return rows.select(*ROW_KEY, *spec.rolling_share_cols())


# -- DuckDB SQL of the expected result over the raw tables ----------------------------------

_PAIR = "PARTITION BY customer_id, product_unit_variant_id ORDER BY week_start"
_WEEK_INDEX = "CAST(floor(datediff('day', DATE '1970-01-01', week_start) / 7.0) AS INTEGER)"


def _rolling_sql() -> str:
    parts = []
    for w in spec.DEFAULT_CONFIG.windows:
        frame = f"OVER ({_PAIR} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
        parts += [
            f"CAST(sum(qty_this_week) {frame} AS DOUBLE) AS roll{w}_qty_sum",
            f"CAST(sum(purchased_this_week) {frame} AS BIGINT) AS roll{w}_purch_cnt",
            f"CAST(sum(spend_this_week) {frame} AS DOUBLE) AS roll{w}_spend_sum",
        ]
    return ",\n       ".join(parts)


def _ratio_sql(n: str, d: str) -> str:
    return f"CASE WHEN {d} > 0 THEN coalesce({n}, 0) / ({d} + 0.001) ELSE 0.0 END"


FEATURE_ROWS_SQL = f"""
WITH {CANONICAL_PANEL_SQL},
hist AS (
SELECT *,
       CAST(lag(qty_this_week) OVER ({_PAIR}) AS DOUBLE) AS lag1_qty,
       CAST(lag(num_orders_week) OVER ({_PAIR}) AS DOUBLE) AS lag1_orders,
       CAST(lag(spend_this_week) OVER ({_PAIR}) AS DOUBLE) AS lag1_spend,
       CAST(lag(purchased_this_week) OVER ({_PAIR}) AS INTEGER) AS lag1_purchased,
       {_rolling_sql()},
       {_WEEK_INDEX} AS week_index,
       CAST(max(CASE WHEN purchased_this_week = 1 THEN {_WEEK_INDEX} END)
            OVER ({_PAIR} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER)
            AS last_purchase_week_index,
       datediff('day', CAST(customer_created_at AS DATE), week_start) / 7.0 AS customer_age_weeks
FROM panel),
cust AS (
SELECT customer_id, week_start,
       coalesce(sum(qty_this_week), 0.0) AS q, coalesce(sum(spend_this_week), 0.0) AS s,
       coalesce(sum(num_orders_week), 0.0) AS o, CAST(coalesce(sum(purchased_this_week), 0) AS BIGINT) AS p
FROM panel GROUP BY customer_id, week_start),
cust_lag AS (
SELECT customer_id, week_start,
       lag(q) OVER (PARTITION BY customer_id ORDER BY week_start) AS cust_qty_sum_lag1,
       lag(s) OVER (PARTITION BY customer_id ORDER BY week_start) AS cust_spend_sum_lag1,
       lag(o) OVER (PARTITION BY customer_id ORDER BY week_start) AS cust_orders_sum_lag1,
       lag(p) OVER (PARTITION BY customer_id ORDER BY week_start) AS cust_sku_purchased_cnt_lag1
FROM cust),
sku AS (
SELECT product_unit_variant_id, week_start,
       coalesce(sum(qty_this_week), 0.0) AS q, coalesce(sum(spend_this_week), 0.0) AS s,
       CAST(coalesce(sum(purchased_this_week), 0) AS BIGINT) AS p,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS a
FROM panel GROUP BY product_unit_variant_id, week_start),
sku_lag AS (
SELECT product_unit_variant_id, week_start,
       lag(q) OVER (PARTITION BY product_unit_variant_id ORDER BY week_start) AS sku_qty_sum_lag1,
       lag(s) OVER (PARTITION BY product_unit_variant_id ORDER BY week_start) AS sku_spend_sum_lag1,
       lag(p) OVER (PARTITION BY product_unit_variant_id ORDER BY week_start) AS sku_cust_purchase_cnt_lag1,
       lag(a) OVER (PARTITION BY product_unit_variant_id ORDER BY week_start) AS sku_cust_active_cnt_lag1
FROM sku),
rows AS (
SELECT h.*, c.cust_qty_sum_lag1, c.cust_spend_sum_lag1, c.cust_orders_sum_lag1,
       c.cust_sku_purchased_cnt_lag1, k.sku_qty_sum_lag1, k.sku_spend_sum_lag1,
       k.sku_cust_purchase_cnt_lag1, k.sku_cust_active_cnt_lag1,
       coalesce(CAST(h.week_index - h.last_purchase_week_index AS DOUBLE), 999.0)
           AS weeks_since_last_purchase
FROM hist h
LEFT JOIN cust_lag c USING (customer_id, week_start)
LEFT JOIN sku_lag k USING (product_unit_variant_id, week_start)),
features AS (
SELECT *,
       {_ratio_sql('lag1_qty', 'cust_qty_sum_lag1')} AS aff_lag1_qty_cust_share,
       {_ratio_sql('lag1_spend', 'cust_spend_sum_lag1')} AS aff_lag1_spend_cust_share,
       {_ratio_sql('lag1_qty', 'sku_qty_sum_lag1')} AS aff_lag1_qty_sku_share,
       {_ratio_sql('lag1_spend', 'sku_spend_sum_lag1')} AS aff_lag1_spend_sku_share,
       {", ".join(f"roll{w}_purch_cnt / {float(w)} AS roll{w}_purch_rate" for w in spec.DEFAULT_CONFIG.windows)},
       {", ".join(
           f"{_ratio_sql(f'roll{w}_qty_sum', 'cust_qty_sum_lag1')} AS aff_roll{w}_qty_cust_share, "
           f"{_ratio_sql(f'roll{w}_qty_sum', 'sku_qty_sum_lag1')} AS aff_roll{w}_qty_sku_share"
           for w in spec.DEFAULT_CONFIG.windows)}
FROM rows)
"""


def _select_sql(cols: list[str]) -> str:
    return FEATURE_ROWS_SQL + "SELECT " + ", ".join(cols) + " FROM features"


_KEY = ["ID", "customer_id", "product_unit_variant_id", "week_start"]

TRAIN_FEATURES_SQL = _select_sql(spec.train_feature_cols())
PAIR_LAGS_SQL = _select_sql(_KEY + spec.lag_cols())
PAIR_ROLLING_SUMS_SQL = _select_sql(_KEY + spec.rolling_cols())
PURCHASE_RECENCY_SQL = _select_sql(_KEY + spec.RECENCY_COLS)
CALENDAR_FEATURES_SQL = _select_sql(_KEY + ["week_index", "customer_age_weeks"])
CUSTOMER_WEEK_LAGS_SQL = _select_sql(_KEY + spec.CUSTOMER_LAG_COLS)
SKU_WEEK_LAGS_SQL = _select_sql(_KEY + spec.SKU_LAG_COLS)
AFFINITY_SHARES_SQL = _select_sql(_KEY + spec.LAG_SHARE_COLS)
PURCHASE_RATES_SQL = _select_sql(_KEY + spec.rate_cols())
ROLLING_SHARES_SQL = _select_sql(_KEY + spec.rolling_share_cols())

CUSTOMER_WEEK_TOTALS_SQL = f"""
WITH {CANONICAL_PANEL_SQL}
SELECT customer_id, week_start,
       coalesce(sum(qty_this_week), 0.0) AS cust_qty_sum_w,
       coalesce(sum(spend_this_week), 0.0) AS cust_spend_sum_w,
       coalesce(sum(num_orders_week), 0.0) AS cust_orders_sum_w,
       CAST(coalesce(sum(purchased_this_week), 0) AS BIGINT) AS cust_sku_purchased_cnt_w
FROM panel GROUP BY customer_id, week_start
"""

SKU_WEEK_TOTALS_SQL = f"""
WITH {CANONICAL_PANEL_SQL}
SELECT product_unit_variant_id, week_start,
       coalesce(sum(qty_this_week), 0.0) AS sku_qty_sum_w,
       coalesce(sum(spend_this_week), 0.0) AS sku_spend_sum_w,
       CAST(coalesce(sum(purchased_this_week), 0) AS BIGINT) AS sku_cust_purchase_cnt_w,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS sku_cust_active_cnt_w
FROM panel GROUP BY product_unit_variant_id, week_start
"""

STREAM_HISTORY_STATE_SQL = (
    FEATURE_ROWS_SQL
    + """SELECT customer_id, product_unit_variant_id, week_start AS week_start_hist, lag1_qty, roll4_qty_sum,
       roll4_purch_cnt, last_purchase_week_index, cust_qty_sum_lag1, sku_qty_sum_lag1
FROM features
QUALIFY row_number() OVER (PARTITION BY customer_id, product_unit_variant_id ORDER BY week_start DESC) = 1"""
)

STREAM_CUSTOMER_WEEK_LAGS_SQL = (
    "SELECT DISTINCT customer_id, week_start, " + ", ".join(spec.CUSTOMER_LAG_COLS) + f" FROM ({CUSTOMER_WEEK_LAGS_SQL})"
)
