"""Training, sizing, bundling and scoring jobs of the forecaster.

Fitted models are kept per Spark application and content of the panel, so
jobs that need the same fold models (for example cross-validation, scoring
and the bundle round trip) train them once per process.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from weekcast import spec
from weekcast.functions.predictions import clip_probability, floor_quantity, mean_of
from weekcast.models import bundle as bundles
from weekcast.models.forest import add_predictions
from weekcast.models.training import QTY_OBJECTIVES, FoldModels, TrainConfig, train_folds
from weekcast.plans.runs import METRICS, leaderboard
from weekcast.plans.scoring_features import align_features, build_scoring_features, history_state, train_feature_types
from weekcast.plans.train_features import build_train_features
from weekcast.session import materialize, work_dir
from weekcast.sources.panel import read_panel, read_scoring_rows
from weekcast.sources.predictions_io import read_predictions_csv, write_predictions_csv
from weekcast.sources.runlog import RUN_LOG_SCHEMA, append_run_record, read_run_log

HOLDOUT = TrainConfig(val_weeks=6, cv_folds=1, two_stage=True)
CROSS_VALIDATION = TrainConfig(val_weeks=6, cv_folds=3)
_FITTED: dict[tuple, object] = {}


def _memo(spark: SparkSession, data_dir: str, name: str, build):
    panel = read_panel(spark, data_dir)
    content = panel.agg(F.count("*"), F.sum(F.xxhash64(*panel.columns).cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, *content, name)
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


def panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features of the stored panel."""
    return build_train_features(read_panel(spark, data_dir))


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features of the stored panel, computed and stored once for training and scoring."""
    return _memo(spark, data_dir, "features", lambda: materialize(panel_features(spark, data_dir), "features"))


def holdout_models(spark: SparkSession, data_dir: str) -> list[FoldModels]:
    """The held-out-week models: the same fit the saved forecaster bundle holds."""
    return forecaster_bundle(spark, data_dir)[1]


def cv_models(spark: SparkSession, data_dir: str) -> list[FoldModels]:
    return _memo(spark, data_dir, "cv", lambda: train_folds(stored_features(spark, data_dir), CROSS_VALIDATION))


# -- scoring ------------------------------------------------------------------


def score_with_folds(
    folds: list[FoldModels],
    rows: DataFrame,
    use_two_stage: dict[str, bool] | None = None,
    cond_log1p: bool = True,
) -> DataFrame:
    """``ID`` and the four predictions: fold means, clipped and floored.

    Where ``use_two_stage`` says so for a horizon, the quantity is the mean
    purchase probability times the conditional quantity.
    """
    use_two_stage = use_two_stage or {}
    df = add_predictions(rows, {f"{name}__f{fm.fold}": model for fm in folds for name, model in fm.models.items()})
    out = {}
    for target in spec.TARGET_COLS:
        out[target] = mean_of([F.col(f"{target}__f{fm.fold}") for fm in folds])
    for h, (p_col, q_col) in spec.HORIZONS.items():
        cond_cols = [F.col(f"cond_{h}__f{fm.fold}") for fm in folds if h in fm.conditional]
        if use_two_stage.get(h) and cond_cols:
            cond = mean_of(cond_cols)
            out[q_col] = out[p_col] * (F.expm1(cond) if cond_log1p else cond)
    return df.select(
        spec.ID,
        clip_probability(out[spec.TARGET_P1]).alias(spec.TARGET_P1),
        floor_quantity(out[spec.TARGET_Q1]).alias(spec.TARGET_Q1),
        clip_probability(out[spec.TARGET_P2]).alias(spec.TARGET_P2),
        floor_quantity(out[spec.TARGET_Q2]).alias(spec.TARGET_Q2),
    )


def scoring_inputs(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Point-in-time inputs of the scoring rows aligned to the training order."""
    if history is None:
        history = stored_features(spark, data_dir)
    feats = build_scoring_features(read_scoring_rows(spark, data_dir), history_state(history))
    return align_features(feats, spec.model_input_cols(), train_feature_types())


KEY = [spec.ID, spec.CUSTOMER, spec.SKU, spec.WEEK]


def _per_target(scored: DataFrame, targets: tuple[str, ...], value: str) -> DataFrame:
    parts = [
        scored.filter(F.col(t).isNotNull()).select(*KEY, F.lit(t).alias("target"), F.col(f"{t}").alias("_y"),
                                                   F.col(f"{t}__pred").alias(value))
        for t in targets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs over a data folder -------------------------------------------------


def _holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_models(spark, data_dir)[0].scored


def purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out purchase probabilities per horizon from weighted classifiers."""
    scored = _holdout_predictions(spark, data_dir)
    return _per_target(scored, spec.PURCHASE_TARGETS, "probability").select(*KEY, "target", "probability")


def quantity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quantity forecasts per horizon from absolute-loss models."""
    scored = _holdout_predictions(spark, data_dir)
    return _per_target(scored, spec.QTY_TARGETS, "prediction").select(*KEY, "target", "prediction")


def two_stage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out log(1 + quantity) forecasts of buyers per horizon."""
    scored = _holdout_predictions(spark, data_dir)
    parts = []
    for h, (p_col, q_col) in spec.HORIZONS.items():
        parts.append(
            scored.filter((F.col(p_col) == 1) & F.col(q_col).isNotNull()).select(
                *KEY, F.lit(h).alias("horizon"), F.col(f"cond_{h}__pred").alias("log_qty")
            )
        )
    return parts[0].unionByName(parts[1])


def method_choice(scored: DataFrame, cond_log1p: bool = True) -> DataFrame:
    """Per horizon: MAE of direct and two-stage quantities, and the choice.

    A horizon without a conditional model (no buyers to learn from) has no
    two-stage error and keeps the direct quantity.
    """
    parts = []
    for h, (p_col, q_col) in spec.HORIZONS.items():
        name = f"cond_{h}__pred"
        cond = F.col(name) if name in scored.columns else F.lit(None).cast("double")
        two = floor_quantity(F.col(f"{p_col}__pred") * (F.expm1(cond) if cond_log1p else cond))
        direct = floor_quantity(F.col(f"{q_col}__pred"))
        parts.append(
            scored.filter(F.col(q_col).isNotNull()).agg(
                F.avg(F.abs(F.col(q_col) - direct)).alias("direct_mae"),
                F.avg(F.abs(F.col(q_col) - two)).alias("two_stage_mae"),
            ).select(F.lit(h).alias("horizon"), "direct_mae", "two_stage_mae")
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumn("use_two_stage", F.coalesce(F.col("two_stage_mae") < F.col("direct_mae"), F.lit(False)))


def quantity_method_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use two-stage quantities per horizon only when their MAE is strictly lower."""
    return method_choice(_holdout_predictions(spark, data_dir))


def _report_frame(spark: SparkSession, folds: list[FoldModels], with_best: bool) -> DataFrame:
    rows = [
        (r["target"], int(r["fold"]), int(r["n_train"]), int(r["n_valid"]),
         None if r["metric"] is None else float(r["metric"]), int(r["best_iteration"]))
        for fm in folds
        for r in fm.report
    ]
    df = spark.createDataFrame(
        rows, "target string, fold int, n_train bigint, n_valid bigint, metric double, best_iteration int"
    )
    return df if with_best else df.drop("best_iteration")


def cv_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per target and rolling fold with its validation metric."""
    return _report_frame(spark, cv_models(spark, data_dir), with_best=False)


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds kept per target, chosen on the held-out weeks' loss curve."""
    rows = []
    for fm in holdout_models(spark, data_dir):
        for r in fm.report:
            curve = r["curve"]
            best = int(r["best_iteration"])
            rows.append((r["target"], int(r["fold"]), len(curve), best,
                         float(curve[best - 1]) if curve else None))
    return spark.createDataFrame(
        rows, "target string, fold int, rounds_trained int, best_iteration int, best_valid_loss double"
    )


def score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring row scored by the cross-validated fold models."""
    return score_with_folds(cv_models(spark, data_dir), scoring_inputs(spark, data_dir))


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fold models with a manifest, load them and score."""
    path = work_dir(spark, "bundle")
    written = bundles.save_bundle(spark, path, cv_models(spark, data_dir), spec.model_input_cols())
    manifest, folds = bundles.load_bundle(spark, path)
    if manifest != written:
        raise RuntimeError("manifest read back differs from the one written")
    return score_with_folds(folds, scoring_inputs(spark, data_dir))


def fold_report(folds: list[FoldModels]) -> dict:
    """Per target: fold metrics and best iterations in fold order, mean and std."""
    report = {}
    for target, key in bundles.TARGET_KEYS.items():
        entries = sorted((r for fm in folds for r in fm.report if r["target"] == target), key=lambda r: r["fold"])
        values = [r["metric"] for r in entries if r["metric"] is not None]
        mean = sum(values) / len(values) if values else None
        std = (sum((v - mean) ** 2 for v in values) / len(values)) ** 0.5 if values else None
        report[key] = {
            "fold_metrics": [r["metric"] for r in entries],
            "fold_best_iterations": [r["best_iteration"] for r in entries],
            "mean": mean,
            "std": std,
        }
    return report


def training_features(
    spark: SparkSession, rebuild, cache_dir: str | None = None, cfg: spec.FeatureConfig = spec.DEFAULT_CONFIG
) -> DataFrame:
    """Training features from the full feature cache when asked and valid, else rebuilt."""
    from weekcast.sources.feature_cache import FULL, read_sidecar

    if cache_dir:
        sidecar = read_sidecar(spark, cache_dir)
        if sidecar and tuple(sidecar.get("config", {}).get("windows", ())) == tuple(cfg.windows):
            try:
                return spark.read.parquet(sidecar.get("out_train") or f"{cache_dir}/{FULL}").select(
                    *spec.train_feature_cols(cfg)
                )
            except AnalysisException:
                pass
    return rebuild()


def train_and_save(
    spark: SparkSession, features: DataFrame, bundle_path: str, run_log_path: str, cfg: TrainConfig,
    used_cache: bool = False, run_id: str | None = None, folds: list[FoldModels] | None = None,
) -> list[FoldModels]:
    """Fit all fold models, choose two-stage per horizon, save, and log the run with its settings.

    A run that is started again under the same ``run_id`` is logged once.
    ``folds`` may hold the run's models if they are trained already.
    """
    started = dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
    folds = folds or train_folds(features, cfg)
    use_two_stage = {}
    if cfg.two_stage and folds[0].conditional:
        use_two_stage = {r["horizon"]: bool(r["use_two_stage"]) for r in method_choice(folds[0].scored, cfg.cond_log1p).collect()}
    report = fold_report(folds)
    manifest = bundles.save_bundle(
        spark, bundle_path, folds, spec.model_input_cols(cfg.cfg), use_two_stage, cfg.cond_log1p, cfg.cfg,
        {"config": {"windows": list(cfg.cfg.windows)}, "val_weeks": cfg.val_weeks, "cv_folds": cfg.cv_folds, **report},
    )
    record = spark.createDataFrame(
        [(
            run_id or uuid.uuid4().hex[:12], started,
            (cfg.val_weeks, cfg.cv_folds, cfg.seed, cfg.qty_objective, json.dumps(asdict(cfg.purchase)),
             json.dumps(asdict(cfg.quantity)), cfg.two_stage, used_cache),
            report["purchase_1w"]["mean"], report["purchase_2w"]["mean"],
            report["qty_1w"]["mean"], report["qty_2w"]["mean"],
            json.dumps(manifest["model_files"]), len(spec.model_input_cols(cfg.cfg)),
        )],
        RUN_LOG_SCHEMA,
    )
    append_run_record(spark, record, run_log_path)
    return folds


def forecaster_bundle(spark: SparkSession, data_dir: str) -> tuple[str, list[FoldModels]]:
    def build():
        from weekcast.sources.feature_cache import write_feature_cache

        path = work_dir(spark, "forecaster")
        # Features are computed once into the cache; training and scoring read it.
        write_feature_cache(spark, panel_features(spark, data_dir), f"{path}/cache")
        features = training_features(spark, lambda: panel_features(spark, data_dir), f"{path}/cache")
        folds = train_and_save(
            spark, features, f"{path}/bundle", f"{path}/runs.jsonl", HOLDOUT, used_cache=True
        )
        return path, folds

    return _memo(spark, data_dir, "forecaster", build)


def compare_objectives(
    spark: SparkSession, features: DataFrame, folder: str, objectives: tuple[str, ...] = tuple(QTY_OBJECTIVES), cfg: TrainConfig = TrainConfig()
) -> DataFrame:
    """One run per quantity objective, logged in ``folder``, with the best by proxy score first.

    All else in ``cfg`` stays the same, so the purchase models are trained
    once, with the first run. Run ids are made from the folder and objective: a
    comparison that is started again on the same folder trains again only the
    runs that aren't logged yet.
    """
    log = f"{folder}/runs.jsonl"
    ids = {name: hashlib.sha256(f"{folder}/{name}".encode()).hexdigest()[:12] for name in objectives}
    try:
        done = {row.run_id for row in read_run_log(spark, log).select("run_id").collect()}
    except AnalysisException:
        done = set()
    runs = {name: replace(cfg, qty_objective=name) for name in objectives if ids[name] not in done}
    if runs:
        first, *others = runs
        trained = {first: train_folds(features, runs[first])}
        with ThreadPoolExecutor(max_workers=4) as pool:
            fits = {name: pool.submit(train_folds, features, runs[name], trained[first]) for name in others}
            trained |= {name: fit.result() for name, fit in fits.items()}
        for name, folds in trained.items():
            bundle = f"{folder}/{name}-{uuid.uuid4().hex[:8]}"
            train_and_save(spark, features, bundle, log, runs[name], run_id=ids[name], folds=folds)
    logged = read_run_log(spark, log).where(F.col("run_id").isin(*ids.values()))
    ranked = leaderboard(logged, top=len(ids)).select("rank", "run_id", "proxy_score")
    return ranked.join(logged.dropDuplicates(["run_id"]), "run_id").select(
        "rank", "run_id", F.col("args.qty_objective").alias("qty_objective"), *METRICS, "proxy_score"
    )


def experiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecaster trained once per quantity objective, and the runs ranked."""
    features = stored_features(spark, data_dir)
    return compare_objectives(spark, features, work_dir(spark, "comparison"))


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, size, save and log the forecaster; one report row per target and fold."""
    _, folds = forecaster_bundle(spark, data_dir)
    return _report_frame(spark, folds, with_best=True)


def predict_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the scoring rows from the saved bundle and write the submission CSV."""
    from weekcast.sources.feature_cache import choose_history

    path, _ = forecaster_bundle(spark, data_dir)
    manifest, folds = bundles.load_bundle(spark, f"{path}/bundle")
    history = choose_history(spark, f"{path}/cache", lambda: panel_features(spark, data_dir))
    inputs = scoring_inputs(spark, data_dir, history)
    use = {"1w": manifest["qty_use_two_stage_1w"], "2w": manifest["qty_use_two_stage_2w"]}
    out = score_with_folds(folds, inputs, use, manifest["qty_cond_log1p"])
    path = work_dir(spark, "submission") + "/submission.csv"
    write_predictions_csv(out, path)
    return read_predictions_csv(spark, path)


def model_importances(fm: FoldModels) -> list[tuple[str, int, str, float]]:
    """(target, fold, feature, importance) of one fold's models, summing to 1 per model."""
    return [
        (target, fm.fold, name, float(share))
        for target, model in fm.models.items()
        if target in spec.TARGET_COLS
        for name, share in zip(model.inputs, model.importance())
    ]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split importance of every model input in the held-out models, per target."""
    rows = [r for fm in holdout_models(spark, data_dir) for r in model_importances(fm)]
    return spark.createDataFrame(rows, "target string, fold int, feature string, importance double")
