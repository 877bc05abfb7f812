"""Reading the panel tables and reducing the panel to one row per key.

The exported panel carries exact copies of rows and corrected re-exports of
some (customer, SKU, week) keys.  ``canonical_panel`` keeps one row per key:
identical rows count once, and among different rows of a key the one with
the greatest quantity, then spend (nulls lowest), wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast import spec


#: Panel rows that one task works on, few enough to be sorted in memory.
TASK_ROWS = 200_000


def task_count(panel: DataFrame) -> int:
    """Number of parts that the rows of ``panel`` are dealt to."""
    return max(1, -(-panel.count() // TASK_ROWS))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_panel")


def read_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_rows")


def keep_order(df: DataFrame) -> list[Column]:
    """Sort order that ranks the rows of one key: the kept row comes first.

    Quantity, then spend, descending with nulls last; the remaining columns
    only make the choice deterministic when two different rows tie.
    """
    first = [spec.QTY, spec.SPEND]
    rest = [c for c in df.columns if c not in first and c not in spec.PAIR_WEEK]
    return [F.col(c).desc_nulls_last() for c in first + rest]


def canonical_panel(panel: DataFrame) -> DataFrame:
    """One row per (customer, SKU, week) with a known week.

    Plan: all rows of a pair are ordered by week and the keep order, and the
    first row of each week survives; exact copies lie side by side and go the
    same way.  That exchange (hash of customer and SKU) and its sort are
    exactly what the pair's lag and rolling windows need, so the rows move
    once.  They move in the order they are read in, so that neighbours of one
    pair stay together and compress well.
    """
    rows = panel.filter(F.col(spec.WEEK).isNotNull())
    ranked = Window.partitionBy(*spec.PAIR).orderBy(F.col(spec.WEEK), *keep_order(rows))
    return (
        rows.withColumn("_prev_week", F.lag(spec.WEEK).over(ranked))
        .filter(F.col("_prev_week").isNull() | (F.col("_prev_week") != F.col(spec.WEEK)))
        .drop("_prev_week")
    )


def read_canonical_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel's canonical rows, dealt to tasks by pair.

    The number of tasks grows with the panel, so that no task has more rows to
    sort when the panel is larger.
    """
    panel = read_panel(spark, data_dir)
    return canonical_panel(panel.repartition(task_count(panel), *spec.PAIR))


# DuckDB text of the same rule, shared by the expected-result SQL of every query
# that reads the canonical panel.
CANONICAL_PANEL_SQL = """
panel AS (
    SELECT * EXCLUDE (_version) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, product_unit_variant_id, week_start
            ORDER BY qty_this_week DESC NULLS LAST, spend_this_week DESC NULLS LAST,
                     ID DESC NULLS LAST, product_id DESC NULLS LAST,
                     product_grade_variant_id DESC NULLS LAST, grade_name DESC NULLS LAST,
                     unit_name DESC NULLS LAST, selling_price DESC NULLS LAST,
                     customer_category DESC NULLS LAST, customer_status DESC NULLS LAST,
                     customer_created_at DESC NULLS LAST, num_orders_week DESC NULLS LAST,
                     purchased_this_week DESC NULLS LAST,
                     Target_purchase_next_1w DESC NULLS LAST, Target_qty_next_1w DESC NULLS LAST,
                     Target_purchase_next_2w DESC NULLS LAST, Target_qty_next_2w DESC NULLS LAST
        ) AS _version
        FROM (SELECT DISTINCT * FROM weekly_panel WHERE week_start IS NOT NULL)
    ) WHERE _version = 1
)"""
