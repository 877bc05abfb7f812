"""Run-log reports: a flat summary of every run and a leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.session import work_dir
from weekcast.sources.panel import read_table
from weekcast.sources.predictions_io import EXACT_TEXT
from weekcast.sources.runlog import ARGS_SCHEMA

METRICS = ["purchase_1w_mean_auc", "purchase_2w_mean_auc", "qty_1w_mean_mae", "qty_2w_mean_mae"]


def flatten_runs(runs: DataFrame) -> DataFrame:
    """Each ``args`` field becomes ``arg_<field>``; other fields are kept as they are."""
    return runs.select(
        "run_id",
        "started_at_utc",
        *[F.col(f"args.{f.name}").alias(f"arg_{f.name}") for f in ARGS_SCHEMA.fields],
        *METRICS,
        "model_files",
        "feature_count",
    )


def mean_present(a: str, b: str) -> F.Column:
    """Mean of the non-null values of two columns; null when both are null."""
    return F.coalesce((F.col(a) + F.col(b)) / 2.0, F.col(a), F.col(b))


def leaderboard(runs: DataFrame, top: int = 15, mae_weight: float = 0.01) -> DataFrame:
    """The ``top`` runs by ``avg_auc - mae_weight * avg_mae``, best first.

    Copies of a record (same ``run_id``) count once.  Runs without a score
    rank last; ties go to the smaller ``run_id``.  The top-k is taken with a
    bounded per-partition sort, so only ``top`` rows per task move.
    """
    scored = runs.dropDuplicates(["run_id"]).select(
        "started_at_utc",
        "run_id",
        mean_present("purchase_1w_mean_auc", "purchase_2w_mean_auc").alias("avg_auc"),
        mean_present("qty_1w_mean_mae", "qty_2w_mean_mae").alias("avg_mae"),
        F.col("args.cv_folds").alias("arg_cv_folds"),
        F.col("args.val_weeks").alias("arg_val_weeks"),
        F.col("args.qty_objective").alias("arg_qty_objective"),
    ).withColumn("proxy_score", F.col("avg_auc") - F.lit(mae_weight) * F.col("avg_mae"))
    order = [F.col("proxy_score").desc_nulls_last(), F.col("run_id").asc()]
    best = scored.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "started_at_utc", "run_id", "avg_auc", "avg_mae", "proxy_score",
        "arg_cv_folds", "arg_val_weeks", "arg_qty_objective",
    )


# -- jobs over a data folder -------------------------------------------------


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log flattened, ordered by start time and written as CSV."""
    flat = flatten_runs(read_table(spark, data_dir, "run_log")).orderBy("started_at_utc")
    flat.write.options(**EXACT_TEXT).csv(work_dir(spark, "runs") + "/summary.csv")
    return flat


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 best logged runs by the local proxy score."""
    return leaderboard(read_table(spark, data_dir, "run_log"))


# -- DuckDB SQL of the expected result -----------------------------------------------------

RUN_SUMMARY_SQL = """
SELECT run_id, started_at_utc,
       args.val_weeks AS arg_val_weeks, args.cv_folds AS arg_cv_folds, args.seed AS arg_seed,
       args.qty_objective AS arg_qty_objective, args.purchase_params AS arg_purchase_params,
       args.qty_params AS arg_qty_params, args.two_stage_qty AS arg_two_stage_qty,
       args.use_cache AS arg_use_cache,
       purchase_1w_mean_auc, purchase_2w_mean_auc, qty_1w_mean_mae, qty_2w_mean_mae,
       model_files, feature_count
FROM run_log
"""

RUN_LEADERBOARD_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log ORDER BY run_id),
s AS (
  SELECT started_at_utc, run_id,
         coalesce((purchase_1w_mean_auc + purchase_2w_mean_auc) / 2, purchase_1w_mean_auc, purchase_2w_mean_auc) AS avg_auc,
         coalesce((qty_1w_mean_mae + qty_2w_mean_mae) / 2, qty_1w_mean_mae, qty_2w_mean_mae) AS avg_mae,
         args.cv_folds AS arg_cv_folds, args.val_weeks AS arg_val_weeks, args.qty_objective AS arg_qty_objective
  FROM r),
t AS (SELECT *, avg_auc - 0.01 * avg_mae AS proxy_score FROM s),
k AS (SELECT CAST(row_number() OVER (ORDER BY proxy_score DESC NULLS LAST, run_id) AS INTEGER) AS rank, * FROM t)
SELECT rank, started_at_utc, run_id, avg_auc, avg_mae, proxy_score, arg_cv_folds, arg_val_weeks, arg_qty_objective
FROM k WHERE rank <= 15
"""
