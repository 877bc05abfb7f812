"""Customer-week and SKU-week totals and their one-week lags.

Totals are aggregated before anything else touches them: a partial
(map-side) aggregate shrinks a hot customer or SKU to one row per week and
map task before the shuffle.  The lag window then runs on the small totals
table, whose partitions hold at most one row per week of a customer or SKU.
The lagged totals are attached to panel rows with an equi-join. The weeks of a
customer or SKU are packed into one row, so that these joins are by customer
or SKU alone: panel rows that lie with their customer already don't move, and
all keep their order. SKU totals go to every task unless they are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast import spec
from weekcast.session import materialize

#: Up to so many SKU weeks, some 30 MB, go to every task; of more, each task gets its own.
SHARED_WEEKS = 500_000


def _zero_if_null(total, kind: str = "double"):
    return F.coalesce(total.cast(kind), F.lit(0).cast(kind))


def customer_week_totals(panel: DataFrame) -> DataFrame:
    """Per customer and week: sums of quantity, spend, orders and purchase flags.

    Nulls are skipped and a sum of only nulls is 0.
    """
    return panel.groupBy(spec.CUSTOMER, spec.WEEK).agg(
        _zero_if_null(F.sum(spec.QTY)).alias("cust_qty_sum_w"),
        _zero_if_null(F.sum(spec.SPEND)).alias("cust_spend_sum_w"),
        _zero_if_null(F.sum(spec.ORDERS)).alias("cust_orders_sum_w"),
        _zero_if_null(F.sum(spec.PURCHASED), "bigint").alias("cust_sku_purchased_cnt_w"),
    )


def sku_week_totals(panel: DataFrame) -> DataFrame:
    """Per SKU and week: quantity, spend, buyers and active customers.

    ``panel`` must be canonical (one row per customer, SKU and week), so the
    number of active customers is the number of rows with a customer id and
    needs no distinct aggregate.
    """
    return panel.groupBy(spec.SKU, spec.WEEK).agg(
        _zero_if_null(F.sum(spec.QTY)).alias("sku_qty_sum_w"),
        _zero_if_null(F.sum(spec.SPEND)).alias("sku_spend_sum_w"),
        _zero_if_null(F.sum(spec.PURCHASED), "bigint").alias("sku_cust_purchase_cnt_w"),
        F.count(spec.CUSTOMER).cast("bigint").alias("sku_cust_active_cnt_w"),
    )


def _lag_totals(totals: DataFrame, entity: str, names: list[tuple[str, str]]) -> DataFrame:
    w = Window.partitionBy(entity).orderBy(spec.WEEK)
    return totals.select(
        entity,
        spec.WEEK,
        *[F.lag(src, 1).over(w).alias(dst) for src, dst in names],
    )


def customer_week_lags(totals: DataFrame) -> DataFrame:
    """Each customer week with the totals of the customer's previous observed week."""
    return _lag_totals(
        totals,
        spec.CUSTOMER,
        [
            ("cust_qty_sum_w", "cust_qty_sum_lag1"),
            ("cust_spend_sum_w", "cust_spend_sum_lag1"),
            ("cust_orders_sum_w", "cust_orders_sum_lag1"),
            ("cust_sku_purchased_cnt_w", "cust_sku_purchased_cnt_lag1"),
        ],
    )


def sku_week_lags(totals: DataFrame) -> DataFrame:
    """Each SKU week with the totals of the SKU's previous observed week."""
    return _lag_totals(
        totals,
        spec.SKU,
        [
            ("sku_qty_sum_w", "sku_qty_sum_lag1"),
            ("sku_spend_sum_w", "sku_spend_sum_lag1"),
            ("sku_cust_purchase_cnt_w", "sku_cust_purchase_cnt_lag1"),
            ("sku_cust_active_cnt_w", "sku_cust_active_cnt_lag1"),
        ],
    )


def _join_lags(panel_rows: DataFrame, lags: DataFrame, entity: str, columns: list[str], how: str) -> DataFrame:
    """Left-join ``columns`` of ``lags``, looked up in a map of each entity's weeks; ``how`` is a join hint."""
    week = F.struct(spec.WEEK, F.struct(*columns))
    weeks = lags.where(F.col(spec.WEEK).isNotNull()).groupBy(entity).agg(F.map_from_entries(F.collect_list(week)).alias("_weeks"))
    known = F.col("_weeks")[F.col(spec.WEEK)]
    rows = panel_rows.join(weeks.hint(how), entity, "left")
    return rows.select(*panel_rows.columns, *[known[c].alias(c) for c in columns])


def attach_week_lags(panel_rows: DataFrame, canonical: DataFrame) -> DataFrame:
    """Left-join customer and SKU lagged totals of ``canonical`` onto its rows."""
    return join_week_lags(panel_rows, customer_week_totals(canonical), sku_week_totals(canonical))


def join_week_lags(panel_rows: DataFrame, customer_totals: DataFrame, sku_totals: DataFrame) -> DataFrame:
    """Left-join the totals of each row's previous customer week and SKU week."""
    return join_sku_lags(join_customer_lags(panel_rows, customer_totals), sku_totals)


def join_customer_lags(panel_rows: DataFrame, customer_totals: DataFrame) -> DataFrame:
    """Left-join the totals of each row's previous customer week."""
    return _join_lags(panel_rows, customer_week_lags(customer_totals), spec.CUSTOMER, spec.CUSTOMER_LAG_COLS, "shuffle_hash")


def join_sku_lags(panel_rows: DataFrame, sku_totals: DataFrame) -> DataFrame:
    """Left-join the totals of each row's previous SKU week."""
    lags = materialize(sku_week_lags(sku_totals), "sku-weeks")
    how = "broadcast" if lags.count() <= SHARED_WEEKS else "shuffle_hash"
    return _join_lags(panel_rows, lags, spec.SKU, spec.SKU_LAG_COLS, how)
