"""Validation metrics computed as distributed aggregates.

ROC AUC is the Mann-Whitney statistic with ties counted one half:
``sum over positives of (negatives with lower score + negatives with equal
score / 2) / (P * N)``.  It needs, for each distinct score, the number of
negatives below it.  A single global running sum would put every distinct
score into one task, so scores are first cut into range buckets at
approximate quantiles; running sums are taken inside each bucket and the
bucket offsets come from a small per-bucket table.  Rows are first collapsed
to one row per distinct (group, score), with map-side combining.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _score_buckets(
    counts: DataFrame, score: str, n_buckets: int, rel_error: float, sample_of: DataFrame | None = None
) -> DataFrame:
    """Add a range bucket column cut at approximate quantiles of the scores.

    Quantiles come from ``sample_of`` (row-level scores, so buckets hold
    equal shares of rows) when given, else from the distinct scores of
    ``counts`` (equal shares of work).
    """
    if n_buckets <= 1:
        return counts.withColumn("_bucket", F.lit(0.0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    source = sample_of if sample_of is not None else counts
    cuts = source.approxQuantile(score, probs, rel_error)
    splits = sorted(set(float(c) for c in cuts if c is not None and math.isfinite(c)))
    splits = [float("-inf"), *splits, float("inf")]
    if len(splits) < 3:
        return counts.withColumn("_bucket", F.lit(0.0))
    bucketizer = Bucketizer(splits=splits, inputCol=score, outputCol="_bucket", handleInvalid="keep")
    return bucketizer.transform(counts)


def roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    groups: list[str] | None = None,
    exact: bool = True,
    n_buckets: int | None = None,
) -> DataFrame:
    """AUC per group over rows with non-null label and score.

    Returns ``groups + [n_pos, n_neg, auc]``, also for groups without such
    rows; ``auc`` is null when a group lacks one of the classes.  With ``exact=False`` each equal-frequency bucket
    counts as one tie, which moves the result by at most about
    ``1.5 / n_buckets`` (1024 buckets by default).
    """
    groups = list(groups or [])
    n_buckets = n_buckets or (256 if exact else 1024)
    # Rows without label or score share one null score and count for nothing.
    known = F.when(F.col(label).isNotNull(), F.col(score).cast("double"))
    rows = df.select(*groups, F.col(label).alias("_y"), known.alias("_s"))
    counts = rows.groupBy(*groups, "_s").agg(
        F.count_if(F.col("_s").isNotNull() & (F.col("_y") == 1)).alias("_pos"),
        F.count_if(F.col("_s").isNotNull() & (F.col("_y") == 0)).alias("_neg"),
    )
    if exact:
        bucketed = _score_buckets(counts, "_s", n_buckets, 0.5 / max(n_buckets, 1))
    else:
        # Equal-frequency buckets: treating a bucket as one tie then moves the
        # result by at most about 1.5 / n_buckets.
        bucketed = _score_buckets(counts, "_s", n_buckets, 0.25 / max(n_buckets, 1), sample_of=rows.select("_s"))
    bucketed = bucketed.withColumn("_bucket", F.coalesce("_bucket", F.lit(-1.0)))  # that of the null score
    per_bucket = bucketed.groupBy(*groups, "_bucket").agg(
        F.sum("_pos").alias("_bpos"), F.sum("_neg").alias("_bneg")
    )
    gw = Window.partitionBy(*groups) if groups else Window.partitionBy()
    offsets = per_bucket.withColumn(
        "_neg_before",
        F.coalesce(
            F.sum("_bneg").over(gw.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    if exact:
        within = Window.partitionBy(*groups, "_bucket").orderBy("_s").rowsBetween(
            Window.unboundedPreceding, -1
        )
        scored = bucketed.withColumn(
            "_neg_below", F.coalesce(F.sum("_neg").over(within), F.lit(0))
        ).join(offsets.select(*groups, "_bucket", "_neg_before"), [*groups, "_bucket"])
        contrib = scored.select(
            *groups,
            (F.col("_pos") * (F.col("_neg_before") + F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_u"),
            "_pos",
            "_neg",
        )
    else:
        contrib = offsets.select(
            *groups,
            (F.col("_bpos") * (F.col("_neg_before") + F.col("_bneg") / 2.0)).alias("_u"),
            F.col("_bpos").alias("_pos"),
            F.col("_bneg").alias("_neg"),
        )
    agg = contrib.groupBy(*groups).agg(
        F.sum("_u").alias("_u"), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg")
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(
        *groups,
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
        auc.cast("double").alias("auc"),
    )


def mean_absolute_error(
    df: DataFrame, label: str, forecast: str | F.Column, groups: list[str] | None = None
) -> DataFrame:
    """``groups + [n, mae]`` over rows where label and forecast are non-null; a group without any has 0 and null."""
    groups = list(groups or [])
    f = F.col(forecast) if isinstance(forecast, str) else forecast
    error = F.abs(F.col(label).cast("double") - f.cast("double"))
    return df.select(*groups, error.alias("_error")).groupBy(*groups).agg(
        F.count("_error").cast("bigint").alias("n"), F.avg("_error").cast("double").alias("mae")
    )


def positive_weight(n_pos: F.Column, n_neg: F.Column) -> F.Column:
    """``max(1, negatives / positives)``, or 1 without positives."""
    return F.when(n_pos > 0, F.greatest(F.lit(1.0), n_neg.cast("double") / n_pos.cast("double"))).otherwise(
        F.lit(1.0)
    )


def class_weights(rows: DataFrame, label: str, groups: list[str]) -> DataFrame:
    """``groups + [n_pos, n_neg, weight]`` for a 0/1 label, nulls ignored."""
    agg = rows.groupBy(*groups).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("n_pos"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("n_neg"),
    )
    return agg.withColumn("weight", positive_weight(F.col("n_pos"), F.col("n_neg")))


def fold_summary(metrics: DataFrame, group: str, fold: str, value: str) -> DataFrame:
    """Per group: metrics in fold order, their mean and population std."""
    return metrics.groupBy(group).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col(fold), F.col(value)))),
            lambda s: s[value],
        ).alias("fold_metrics"),
        F.avg(value).cast("double").alias("mean"),
        F.stddev_pop(value).cast("double").alias("std"),
    )
