"""Checks of the panel's grain and its category vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast import spec
from weekcast.sources.panel import CANONICAL_PANEL_SQL, canonical_panel, read_panel


def repeated_keys(panel: DataFrame) -> DataFrame:
    """(customer, SKU, week) keys with more than one row.

    ``n_rows`` counts the rows and ``n_versions`` the distinct rows among
    them (all columns compared, null equal to null).  Copies are counted by
    a first aggregate over whole rows, combined map-side, so a key repeated
    millions of times reaches the second aggregate as a handful of rows.
    """
    rows = panel.filter(F.col(spec.WEEK).isNotNull())
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(*spec.PAIR_WEEK).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
    )
    return per_key.filter(F.col("n_rows") > 1)


def category_codes(features: DataFrame, columns: tuple[str, ...] = spec.CATEGORICAL_COLS) -> DataFrame:
    """Integer codes per category column, learned from training rows.

    Distinct non-null values sorted by code point get 0, 1, 2, ...; one more
    row per column (value null) carries the code for null and unseen values.
    The window runs on distinct values only, one partition per column.
    """
    long = features.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("e")
    ).select("e.*")
    values = long.filter(F.col("value").isNotNull()).distinct()
    coded = values.withColumn(
        "code",
        (F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1).cast("int"),
    )
    unseen = coded.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("code")).select(
        "column_name", F.lit(None).cast("string").alias("value"), "code"
    )
    # A column without any non-null value still gets its null code 0.
    none_seen = (
        long.groupBy("column_name")
        .agg(F.count_if(F.col("value").isNotNull()).alias("_n"))
        .filter(F.col("_n") == 0)
        .select("column_name", F.lit(None).cast("string").alias("value"), F.lit(0).alias("code"))
    )
    return coded.unionByName(unseen).unionByName(none_seen)


# -- jobs over a data folder -------------------------------------------------


def panel_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and conflicting (customer, SKU, week) keys of the panel."""
    return repeated_keys(read_panel(spark, data_dir))


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the four category columns learned from the training rows."""
    return category_codes(canonical_panel(read_panel(spark, data_dir)))


# -- DuckDB SQL of the expected result -----------------------------------------------------

PANEL_GRAIN_CHECK_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM weekly_panel WHERE week_start IS NOT NULL GROUP BY ALL)
SELECT customer_id, product_unit_variant_id, week_start,
       CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM v GROUP BY customer_id, product_unit_variant_id, week_start HAVING sum(copies) > 1
"""

CATEGORY_ENCODING_SQL = f"""
WITH {CANONICAL_PANEL_SQL},
l AS (SELECT 'grade_name' AS column_name, grade_name AS value FROM panel
      UNION ALL SELECT 'unit_name', unit_name FROM panel
      UNION ALL SELECT 'customer_category', customer_category FROM panel
      UNION ALL SELECT 'customer_status', customer_status FROM panel),
d AS (SELECT DISTINCT column_name, value FROM l WHERE value IS NOT NULL)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM d
UNION ALL
SELECT column_name, NULL, CAST(count(*) AS INTEGER) FROM d GROUP BY column_name
"""
