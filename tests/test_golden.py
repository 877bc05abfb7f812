"""Hand-worked expectations on tiny panels built in the test."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from weekcast import spec
from weekcast.functions.predictions import clip_probability, floor_quantity, two_stage_quantity
from weekcast.operators import metrics, splits, week_totals
from weekcast.plans.train_features import build_train_features
from weekcast.session import setting
from weekcast.sources.csv_scan import parse_panel_text

D = dt.date

# (customer, sku, week, qty, orders, spend, purchased); pair (1, 10) skips 2024-01-22.
GOLDEN = [
    (1, 10, D(2024, 1, 1), 2.0, 1.0, 20.0, 1),
    (1, 10, D(2024, 1, 8), 0.0, 0.0, 0.0, 0),
    (1, 10, D(2024, 1, 15), 3.0, 2.0, 30.0, 1),
    (1, 10, D(2024, 1, 29), 5.0, 1.0, 50.0, 1),
    (1, 20, D(2024, 1, 1), 6.0, 1.0, 30.0, 1),
    (1, 20, D(2024, 1, 8), None, None, None, 0),
    (1, 20, D(2024, 1, 15), 0.0, 0.0, 0.0, 0),
    (2, 10, D(2024, 1, 8), None, None, None, 0),
    (2, 10, D(2024, 1, 15), 4.0, 1.0, 40.0, 1),
]


def make_panel(spark, rows):
    full = []
    for c, s, w, q, o, sp, p in rows:
        full.append(
            (f"{c}_{s}_{w}", w, c, s, None, None, "A", "kg", 1.0, "cat", "active", None,
             q, o, sp, p, 0, 0.0, 0, 0.0)
        )
    return spark.createDataFrame(full, spec.PANEL_SCHEMA)


@pytest.fixture()
def features(spark):
    return build_train_features(make_panel(spark, GOLDEN))


def by_key(df):
    return {(r[spec.CUSTOMER], r[spec.SKU], r[spec.WEEK]): r for r in df.collect()}


def test_training_rows_move_once_after_they_are_stored(spark):
    # Rows are stored where their customer's histories and totals are made; only the weeks of SKUs still move, to be packed.
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = build_train_features(make_panel(spark, GOLDEN))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_large_sku_totals_are_not_sent_to_every_task(spark, features, monkeypatch):
    monkeypatch.setattr(week_totals, "SHARED_WEEKS", 0)
    assert by_key(build_train_features(make_panel(spark, GOLDEN))) == by_key(features)


def test_training_features_golden(features):
    rows = by_key(features)
    expect = {
        # key: week_index, lag1_qty, roll2, roll4, roll4_purch, last_purchase, weeks_since,
        #      cust_qty_lag1, sku_qty_lag1, sku_active_lag1, qty_cust_share
        (1, 10, D(2024, 1, 1)): (2817, None, None, None, None, None, 999, None, None, None, 0),
        (1, 10, D(2024, 1, 8)): (2818, 2, 2, 2, 1, 2817, 1, 8, 2, 1, 0.249969),
        (1, 10, D(2024, 1, 15)): (2819, 0, 2, 2, 1, 2817, 2, 0, 0, 2, 0),
        (1, 10, D(2024, 1, 29)): (2821, 3, 3, 5, 2, 2819, 2, 3, 7, 2, 0.999667),
        (1, 20, D(2024, 1, 1)): (2817, None, None, None, None, None, 999, None, None, None, 0),
        (1, 20, D(2024, 1, 8)): (2818, 6, 6, 6, 1, 2817, 1, 8, 6, 1, 0.749906),
        (1, 20, D(2024, 1, 15)): (2819, None, 6, 6, 1, 2817, 2, 0, 0, 1, 0),
        (2, 10, D(2024, 1, 8)): (2818, None, None, None, None, None, 999, None, 2, 1, 0),
        (2, 10, D(2024, 1, 15)): (2819, None, None, None, 0, None, 999, 0, 0, 2, 0),
    }
    cols = ["week_index", "lag1_qty", "roll2_qty_sum", "roll4_qty_sum", "roll4_purch_cnt",
            "last_purchase_week_index", "weeks_since_last_purchase", "cust_qty_sum_lag1",
            "sku_qty_sum_lag1", "sku_cust_active_cnt_lag1", "aff_lag1_qty_cust_share"]
    for key, values in expect.items():
        got = [rows[key][c] for c in cols]
        for c, g, e in zip(cols, got, values):
            if e is None:
                assert g is None, (key, c, g)
            else:
                assert g == pytest.approx(e, abs=1e-6), (key, c, g, e)


def test_training_features_shape(features):
    assert features.columns == spec.train_feature_cols()
    assert len(features.columns) == 60
    assert not set(spec.BEHAVIOUR_COLS) & set(features.columns)


def test_duplicates_keep_greatest_quantity(spark):
    rows = GOLDEN + [GOLDEN[0], (1, 10, D(2024, 1, 1), 1.0, 9.0, 99.0, 1), (1, 10, D(2024, 1, 1), None, 1.0, 5.0, 1)]
    got = by_key(build_train_features(make_panel(spark, rows)))
    assert len(got) == len(GOLDEN)
    assert got[(1, 10, D(2024, 1, 8))]["lag1_qty"] == 2.0


def test_null_week_rows_are_dropped(spark):
    rows = GOLDEN + [(1, 10, None, 7.0, 1.0, 7.0, 1)]
    assert build_train_features(make_panel(spark, rows)).count() == len(GOLDEN)


def test_rolling_folds(spark):
    weeks = [(D(2024, 1, 1) + dt.timedelta(days=7 * i),) for i in range(10)]
    panel = spark.createDataFrame(weeks, "week_start date")
    folds = splits.rolling_folds(panel, block=2, folds=2).collect()
    roles = {(r.fold, r.week_start): r.role for r in folds}
    w = [x[0] for x in weeks]
    assert [d for d in w if roles.get((0, d)) == "train"] == w[:8]
    assert [d for d in w if roles.get((0, d)) == "valid"] == w[8:]
    assert [d for d in w if roles.get((1, d)) == "train"] == w[:6]
    assert [d for d in w if roles.get((1, d)) == "valid"] == w[6:8]


@pytest.mark.parametrize("n_weeks,block,folds", [(8, 6, 1), (12, 6, 2), (10, 0, 1), (10, 2, 0)])
def test_fold_errors(spark, n_weeks, block, folds):
    weeks = [(D(2024, 1, 1) + dt.timedelta(days=7 * i),) for i in range(n_weeks)]
    with pytest.raises(ValueError):
        splits.rolling_folds(spark.createDataFrame(weeks, "week_start date"), block, folds)


def test_holdout_needs_enough_weeks(spark):
    weeks = [(D(2024, 1, 1) + dt.timedelta(days=7 * i),) for i in range(8)]
    with pytest.raises(ValueError):
        splits.time_holdout_split(spark.createDataFrame(weeks, "week_start date"), 6)


@pytest.mark.parametrize("neg,pos,expect", [(8, 2, 4.0), (2, 8, 1.0), (5, 0, 1.0)])
def test_class_weight(spark, neg, pos, expect):
    df = spark.createDataFrame([(0,)] * neg + [(1,)] * pos + [(None,)], "y int")
    row = metrics.class_weights(df.withColumn("g", F.lit(1)), "y", ["g"]).first()
    assert (row.n_pos, row.n_neg, row.weight) == (pos, neg, expect)


@pytest.mark.parametrize("exact", [True, False])
def test_auc_with_ties(spark, exact):
    rows = [(0, 0.1), (0, 0.4), (0, 0.8), (1, 0.35), (1, 0.4), (1, 0.8), (1, 0.9)]
    df = spark.createDataFrame(rows, "y int, s double")
    row = metrics.roc_auc(df, "y", "s", exact=exact, n_buckets=1 if not exact else 4).first()
    assert row.auc == pytest.approx(2 / 3) if exact else 0 <= row.auc <= 1


def test_auc_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 30))) for _ in range(400)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "y int, s double")
    assert metrics.roc_auc(df, "y", "s", n_buckets=8).first().auc == pytest.approx(brute)
    assert abs(metrics.roc_auc(df, "y", "s", exact=False, n_buckets=256).first().auc - brute) <= 0.005


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first().auc is None


def test_fold_summary(spark):
    df = spark.createDataFrame([("t", 1, 0.9), ("t", 0, 0.7)], "target string, fold int, m double")
    row = metrics.fold_summary(df, "target", "fold", "m").first()
    assert list(row.fold_metrics) == [0.7, 0.9]
    assert row.mean == pytest.approx(0.8) and row.std == pytest.approx(0.1)


def test_clip_and_floor(spark):
    df = spark.createDataFrame([(0.0, -2.0), (1.0, None), (None, 3.0), (float("nan"), float("nan"))], "p double, q double")
    got = df.select(clip_probability("p").alias("p"), floor_quantity("q").alias("q")).collect()
    assert got[0].p == 1e-6 and got[1].p == 1 - 1e-6 and got[2].p is None and math.isnan(got[3].p)
    assert got[0].q == 0.0 and got[1].q is None and got[2].q == 3.0 and math.isnan(got[3].q)


def test_two_stage_quantity(spark):
    df = spark.createDataFrame([(0.5, math.log1p(6.0))], "p double, c double")
    assert df.select(two_stage_quantity("p", "c")).first()[0] == pytest.approx(3.0)


def _preds(spark, rows):
    return spark.createDataFrame(rows, "ID string, Target_purchase_next_1w double, Target_qty_next_1w double, "
                                       "Target_purchase_next_2w double, Target_qty_next_2w double")


def test_text_parsing(spark):
    # Cells made up for the test: junk numbers, a bad date, padded labels, an unknown column.
    rows = [("1", " 42 ", "x", "2024-02-30", "1.0", " Grade A ", "2021-06-01T08:30:00Z", "zzz"),
            ("2", "abc", "1,5", "2024-03-04", "yes", "", "2021-06-01 08:30:00.5", "zzz")]
    df = spark.createDataFrame(rows, "ID string, customer_id string, qty_this_week string, week_start string, "
                                     "purchased_this_week string, grade_name string, customer_created_at string, extra string")
    got = parse_panel_text(df).collect()
    assert got[0].customer_id == 42 and got[0].qty_this_week is None and got[0].week_start is None
    assert got[0].purchased_this_week == 1 and got[0].grade_name == " Grade A "
    assert got[0].customer_created_at == dt.datetime(2021, 6, 1, 8, 30)
    assert got[1].customer_id is None and got[1].purchased_this_week is None and got[1].grade_name is None
    assert got[1].week_start == D(2024, 3, 4) and got[1].customer_created_at == dt.datetime(2021, 6, 1, 8, 30, 0, 500000)
    assert "extra" not in parse_panel_text(df).columns and len(got) == 2


def test_approximate_auc_with_a_heavy_tied_score(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        if i % 2:
            rows.append((rnd.random() < 0.3, 0.0))
        else:
            s = rnd.random()
            rows.append((rnd.random() < s, s))
    rows = [(int(y), s) for y, s in rows]
    pos = sorted(s for y, s in rows if y == 1)
    neg = sorted(s for y, s in rows if y == 0)
    import bisect

    u = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    brute = u / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first().auc == pytest.approx(brute)
    assert abs(metrics.roc_auc(df, "y", "s", exact=False).first().auc - brute) <= 0.005
