"""Replays of past weeks that tell how models would have served them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast import spec
from weekcast.functions.predictions import floor_quantity
from weekcast.models.training import FoldModels, score_fold
from weekcast.operators import metrics, splits
from weekcast.plans.forecasting import HOLDOUT, forecaster_bundle, panel_features, training_features
from weekcast.plans.scoring_features import build_scoring_features, history_state
from weekcast.session import materialize

KEY = list(spec.PAIR_WEEK)
KINDS = ("served", "fresh", "baseline")


def serving_metrics(features: DataFrame, models: FoldModels, val_weeks: int) -> DataFrame:
    """Accuracy of ``models`` on the last ``val_weeks`` weeks, by the inputs that they are given.

    ``served_metric``: the weeks are scored as future rows are, all from the
    history that was known when they began. ``fresh_metric``: every row has
    the history up to its own week. ``baseline_metric``: without a model, the
    served purchase rate as a score, or 0 as a quantity. Purchases are
    measured by the area under the ROC curve, quantities by the mean absolute
    error.

    One row per target and number of ``weeks_ahead`` that a week lies beyond
    the last training week; 0 stands for all weeks together.
    """
    weeks = splits.distinct_weeks(features)
    first = splits.holdout_cut(weeks, val_weeks)
    last_known = max(week for week in weeks if week < first)
    known, valid = features.where(F.col(spec.WEEK) < F.lit(first)), features.where(F.col(spec.WEEK) >= F.lit(first))
    rows = build_scoring_features(valid.select(*spec.SCORING_COLS), history_state(known))
    served = score_fold(models, rows, "__served").select(
        *KEY, F.col("roll16_purch_rate").alias("_rate"), *[f"{t}__served" for t in spec.TARGET_COLS]
    )
    fresh = score_fold(models, valid, "__fresh").select(*KEY, *spec.TARGET_COLS, *[f"{t}__fresh" for t in spec.TARGET_COLS])
    ahead = F.ceil(F.datediff(F.col(spec.WEEK), F.lit(last_known)) / 7).cast("int")
    both = fresh.join(served, KEY).withColumn("weeks_ahead", F.explode(F.array(ahead, F.lit(0))))

    def forecast(target: str, kind: str) -> F.Column:
        if kind == "baseline":
            return F.col("_rate") if target in spec.PURCHASE_TARGETS else F.lit(0.0)
        value = F.col(f"{target}__{kind}")
        return value if target in spec.PURCHASE_TARGETS else floor_quantity(value)

    each = F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.lit(k).alias("kind"), F.col(t).cast("double").alias("label"), forecast(t, k).alias("forecast"))
        for t in spec.TARGET_COLS for k in KINDS
    ]))
    long = materialize(both.select("weeks_ahead", each.alias("e")).select("weeks_ahead", "e.*").where("label IS NOT NULL"), "backtest")
    groups, is_purchase = ["target", "weeks_ahead", "kind"], F.col("target").isin(*spec.PURCHASE_TARGETS)
    auc = metrics.roc_auc(long.where(is_purchase), "label", "forecast", groups)
    mae = metrics.mean_absolute_error(long.where(~is_purchase), "label", "forecast", groups)
    measured = auc.select(*groups, (F.col("n_pos") + F.col("n_neg")).alias("n"), F.col("auc").alias("metric")).unionByName(
        mae.withColumnRenamed("mae", "metric")
    )
    of_kind = [F.max(F.when(F.col("kind") == k, F.col("metric"))).alias(f"{k}_metric") for k in KINDS]
    return measured.groupBy("target", "weeks_ahead").agg(F.max("n").alias("n_rows"), *of_kind)


def serving_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What older history costs the held-out models, by weeks ahead."""
    path, folds = forecaster_bundle(spark, data_dir)
    features = training_features(spark, lambda: panel_features(spark, data_dir), f"{path}/cache")
    return serving_metrics(features, folds[0], HOLDOUT.val_weeks)
