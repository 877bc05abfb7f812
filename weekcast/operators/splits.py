"""Time-ordered splits over the distinct weeks of a panel.

The week calendar is the only thing brought to the driver: one date per
distinct week, which bounds it by the panel's time span, not its row count.
Fold tables derived from it are therefore of known size and safe to
broadcast when rows are labelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast import spec


def week_calendar(panel: DataFrame, week: str = spec.WEEK) -> DataFrame:
    """Distinct non-null weeks with rank 1 for the earliest.

    The window has no partition on purpose: it runs on the distinct weeks,
    one row per week.
    """
    weeks = panel.select(week).filter(F.col(week).isNotNull()).distinct()
    return weeks.select(week, F.row_number().over(Window.orderBy(week)).cast("int").alias("week_rank"))


def distinct_weeks(panel: DataFrame, week: str = spec.WEEK) -> list:
    """Sorted distinct weeks, collected (bounded by the time span)."""
    rows = panel.select(week).filter(F.col(week).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def holdout_cut(weeks: list, n_valid: int) -> object:
    """First validation week: the ``n_valid``-th latest distinct week."""
    if n_valid < 1:
        raise ValueError("validation block must hold at least one week")
    if len(weeks) <= n_valid + 2:
        raise ValueError(f"need more than {n_valid + 2} distinct weeks, found {len(weeks)}")
    return weeks[-n_valid]


def time_holdout_split(panel: DataFrame, n_valid: int = 6, weeks: list | None = None) -> DataFrame:
    """Rows labelled 'valid' in the last ``n_valid`` distinct weeks, else 'train'.

    ``weeks`` are the panel's sorted distinct weeks, if known already.
    """
    cut = holdout_cut(distinct_weeks(panel) if weeks is None else weeks, n_valid)
    role = F.when(F.col(spec.WEEK) >= F.lit(cut), "valid").otherwise("train")
    return panel.withColumn("role", role)


def check_fold_sizes(n_weeks: int, block: int, folds: int) -> None:
    if block < 1 or folds < 1:
        raise ValueError("block size and fold count must be at least 1")
    if n_weeks <= block + 2:
        raise ValueError(f"need more than {block + 2} distinct weeks, found {n_weeks}")
    if n_weeks <= block * folds:
        raise ValueError(
            f"{folds} folds of {block} weeks need more than {block * folds} weeks, found {n_weeks}"
        )


def fold_bounds(weeks: list, block: int, folds: int) -> list[tuple[int, object, object]]:
    """(fold, first validation week, last validation week) for sorted distinct weeks.

    Fold k validates on the k-th block of ``block`` weeks counted from the
    newest and trains on every week before the block.
    """
    check_fold_sizes(len(weeks), block, folds)
    newest_first = list(reversed(weeks))
    out = []
    for k in range(folds):
        chunk = newest_first[k * block:(k + 1) * block]
        out.append((k, chunk[-1], chunk[0]))
    return out


def rolling_folds(panel: DataFrame, block: int = 6, folds: int = 3) -> DataFrame:
    """(fold, week_start, role) for rolling-origin folds.

    Sorting weeks newest first, fold k validates ranks ``k*block+1 ..
    (k+1)*block`` and trains on every older week.  Each week is expanded
    only into the folds it belongs to, so no cross join is needed.
    """
    weeks = distinct_weeks(panel)
    check_fold_sizes(len(weeks), block, folds)
    cal = week_calendar(panel).withColumn("desc_rank", F.lit(len(weeks)) + 1 - F.col("week_rank"))
    r = F.col("desc_rank")
    valid_fold = F.floor((r - 1) / block).cast("int")
    last_train_fold = F.least(F.lit(folds - 1), valid_fold - 1)
    entries = F.concat(
        F.when(
            valid_fold < folds,
            F.array(F.struct(valid_fold.alias("fold"), F.lit("valid").alias("role"))),
        ).otherwise(F.array().cast("array<struct<fold:int,role:string>>")),
        F.when(
            last_train_fold >= 0,
            F.transform(
                F.sequence(F.lit(0), last_train_fold),
                lambda k: F.struct(k.cast("int").alias("fold"), F.lit("train").alias("role")),
            ),
        ).otherwise(F.array().cast("array<struct<fold:int,role:string>>")),
    )
    return cal.select(spec.WEEK, F.explode(entries).alias("e")).select(
        F.col("e.fold").alias("fold"), spec.WEEK, F.col("e.role").alias("role")
    )


def label_rows_with_folds(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """Each row once per fold it belongs to, with that fold's role."""
    return rows.join(folds, spec.WEEK, "inner")
