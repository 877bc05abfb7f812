"""Profiles of the training and scoring tables.

Each table is read once per profile: all of its statistics are one
aggregate.  Exact distinct counts of several columns make Spark expand each
row once per column before the partial aggregate; the approximate variant
uses HyperLogLog++ sketches instead, which merge map-side in fixed memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast import spec
from weekcast.sources.panel import read_panel, read_scoring_rows

CARDINALITY_COLS = [
    spec.CUSTOMER,
    spec.SKU,
    "product_id",
    "product_grade_variant_id",
    "customer_category",
    "customer_status",
    "grade_name",
    "unit_name",
]
NULL_RATE_COLS = [
    spec.QTY,
    spec.ORDERS,
    spec.SPEND,
    spec.PURCHASED,
    "selling_price",
    "customer_created_at",
    *spec.TARGET_COLS,
]
# Relative standard deviation of the approximate distinct counts: two
# standard deviations stay within 2%.
APPROX_RSD = 0.01


def n_unique(c: str) -> Column:
    """Exact distinct values, null counted as one value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def approx_n_unique(c: str, rsd: float = APPROX_RSD) -> Column:
    return F.approx_count_distinct(F.col(c), rsd) + F.max(F.col(c).isNull().cast("int"))


def null_rate(c: str) -> Column:
    return F.avg(F.col(c).isNull().cast("double"))


def row_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(s).alias("split"), "rows")
             for s, df in (("train", train), ("test", test))]
    return parts[0].unionByName(parts[1])


def week_range(df: DataFrame, split: str) -> DataFrame:
    return df.agg(
        F.min(spec.WEEK).alias("min_week_start"),
        F.max(spec.WEEK).alias("max_week_start"),
        n_unique(spec.WEEK).cast("bigint").alias("n_unique_week_start"),
    ).select(F.lit(split).alias("split"), "*")


def cardinalities(df: DataFrame, approximate: bool = False) -> DataFrame:
    fn = approx_n_unique if approximate else n_unique
    return df.agg(*[fn(c).cast("bigint").alias(f"n_unique_{c}") for c in CARDINALITY_COLS if c in df.columns])


def null_rates(df: DataFrame) -> DataFrame:
    return df.agg(*[null_rate(c).cast("double").alias(f"null_rate_{c}") for c in NULL_RATE_COLS if c in df.columns])


def profile_table(df: DataFrame, split: str, full: bool) -> DataFrame:
    """Long-format statistics of one table from a single aggregate.

    Statistics of absent columns are skipped.
    """
    stats: list[tuple[str, str, Column]] = [("rows", "", F.count(F.lit(1)))]
    if spec.WEEK in df.columns:
        stats += [
            ("min_week", spec.WEEK, F.min(F.unix_date(F.col(spec.WEEK)))),
            ("max_week", spec.WEEK, F.max(F.unix_date(F.col(spec.WEEK)))),
            ("n_unique", spec.WEEK, n_unique(spec.WEEK)),
        ]
    if full:
        stats += [("n_unique", c, n_unique(c)) for c in CARDINALITY_COLS if c in df.columns]
        stats += [("null_rate", c, null_rate(c)) for c in NULL_RATE_COLS if c in df.columns]
    wide = df.agg(*[e.cast("double").alias(f"s{i}") for i, (_, _, e) in enumerate(stats)])
    entries = F.array(
        *[
            F.struct(F.lit(s).alias("statistic"), F.lit(c).alias("column_name"), F.col(f"s{i}").alias("value"))
            for i, (s, c, _) in enumerate(stats)
        ]
    )
    return wide.select(F.explode(entries).alias("e")).select(
        F.lit(split).alias("split"), "e.statistic", "e.column_name", "e.value"
    )


# -- jobs over a data folder -------------------------------------------------


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the training and scoring tables, every row included."""
    return row_counts(read_panel(spark, data_dir), read_scoring_rows(spark, data_dir))


def profile_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest week and distinct weeks per table."""
    return week_range(read_panel(spark, data_dir), "train").unionByName(
        week_range(read_scoring_rows(spark, data_dir), "test")
    )


def profile_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of key and category columns of the panel."""
    return cardinalities(read_panel(spark, data_dir))


def approx_profile_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts, within 2% with 95% probability."""
    return cardinalities(read_panel(spark, data_dir), approximate=True)


def profile_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of null cells in measure, tenure and target columns."""
    return null_rates(read_panel(spark, data_dir))


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profile statistics of both tables in long format."""
    return profile_table(read_panel(spark, data_dir), "train", full=True).unionByName(
        profile_table(read_scoring_rows(spark, data_dir), "test", full=False)
    )


# -- DuckDB SQL of the expected result -----------------------------------------------------


def _n_unique_sql(c: str) -> str:
    return f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))"


PROFILE_ROW_COUNTS_SQL = """
SELECT 'train' AS split, CAST(count(*) AS BIGINT) AS rows FROM weekly_panel
UNION ALL
SELECT 'test', CAST(count(*) AS BIGINT) FROM scoring_rows
"""

PROFILE_WEEK_RANGE_SQL = f"""
SELECT 'train' AS split, min(week_start) AS min_week_start, max(week_start) AS max_week_start,
       CAST({_n_unique_sql('week_start')} AS BIGINT) AS n_unique_week_start FROM weekly_panel
UNION ALL
SELECT 'test', min(week_start), max(week_start), CAST({_n_unique_sql('week_start')} AS BIGINT) FROM scoring_rows
"""

PROFILE_CARDINALITIES_SQL = "SELECT " + ", ".join(
    f"CAST({_n_unique_sql(c)} AS BIGINT) AS n_unique_{c}" for c in CARDINALITY_COLS
) + " FROM weekly_panel"

PROFILE_NULL_RATES_SQL = "SELECT " + ", ".join(
    f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate_{c}" for c in NULL_RATE_COLS
) + " FROM weekly_panel"

_DAYS = "datediff('day', DATE '1970-01-01', {})"

PROFILE_DATASET_SQL = "\nUNION ALL\n".join(
    [
        "SELECT 'train' AS split, 'rows' AS statistic, '' AS column_name, CAST(count(*) AS DOUBLE) AS value FROM weekly_panel",
        "SELECT 'test', 'rows', '', CAST(count(*) AS DOUBLE) FROM scoring_rows",
    ]
    + [
        f"SELECT '{s}', 'min_week', 'week_start', CAST(min({_DAYS.format('week_start')}) AS DOUBLE) FROM {t}"
        for s, t in (("train", "weekly_panel"), ("test", "scoring_rows"))
    ]
    + [
        f"SELECT '{s}', 'max_week', 'week_start', CAST(max({_DAYS.format('week_start')}) AS DOUBLE) FROM {t}"
        for s, t in (("train", "weekly_panel"), ("test", "scoring_rows"))
    ]
    + [
        f"SELECT '{s}', 'n_unique', 'week_start', CAST({_n_unique_sql('week_start')} AS DOUBLE) FROM {t}"
        for s, t in (("train", "weekly_panel"), ("test", "scoring_rows"))
    ]
    + [
        f"SELECT 'train', 'n_unique', '{c}', CAST({_n_unique_sql(c)} AS DOUBLE) FROM weekly_panel"
        for c in CARDINALITY_COLS
    ]
    + [
        f"SELECT 'train', 'null_rate', '{c}', avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) FROM weekly_panel"
        for c in NULL_RATE_COLS
    ]
)
