"""Training of the purchase and quantity models over time folds.

All models of all folds are independent of each other, so they are trained
in one Spark job. Purchase classifiers give rows with a purchase the weight
``max(1, negatives / positives)``. Metrics are taken on all validation rows
of a fold, scored in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast import spec
from weekcast.models.boosting import BoostParams, Deal, Fit, fit_forests
from weekcast.models.forest import Forest, add_predictions
from weekcast.operators import metrics, splits
from weekcast.session import materialize

#: Loss of the quantity models by the name that runs are configured with.
QTY_OBJECTIVES = {
    "regression_l1": "absolute", "regression": "squared", "huber": "huber", "poisson": "poisson", "tweedie": "tweedie",
}


@dataclass(frozen=True)
class TrainConfig:
    """What to train."""

    val_weeks: int = 6
    cv_folds: int = 1
    seed: int = 42
    purchase: BoostParams = BoostParams("logistic")
    quantity: BoostParams = BoostParams("absolute")
    two_stage: bool = False
    cond_log1p: bool = True
    cfg: spec.FeatureConfig = spec.DEFAULT_CONFIG
    qty_objective: str = "regression_l1"
    deal: Deal = Deal()

    def __post_init__(self):
        if self.two_stage and self.cv_folds > 1:
            raise ValueError("two-stage quantities need a single fold: their method is chosen on one validation block")
        if self.qty_objective not in QTY_OBJECTIVES:
            raise ValueError(f"qty_objective must be one of {tuple(QTY_OBJECTIVES)}")


@dataclass
class FoldModels:
    """Models of one fold by target; buyers' quantities are under ``cond_1w`` and ``cond_2w``.

    ``scored`` has the validation rows with each model's output as
    ``<name>__pred``, stored when the fold was trained.
    """

    fold: int
    models: dict[str, Forest] = field(default_factory=dict)
    report: list[dict] = field(default_factory=list)
    scored: DataFrame | None = field(default=None, repr=False, compare=False)

    @property
    def conditional(self) -> list[str]:
        """Horizons with a model of buyers' quantities."""
        return [h for h in spec.HORIZONS if f"cond_{h}" in self.models]


def _days(date) -> int:
    return date.toordinal() - 719_163  # days since 1970-01-01


def _counts(rows: DataFrame, folds: list[tuple]) -> dict[tuple[int, str], tuple[int, int, float]]:
    """Training rows, validation rows and positive weight per fold and target, from one pass."""
    day, sums = F.col("day"), {}
    for k, first, last in folds:
        for target in spec.TARGET_COLS:
            known, train = F.col(target).isNotNull(), day < _days(first)
            sums[k, target, "train"] = known & train
            sums[k, target, "valid"] = known & day.between(_days(first), _days(last))
            sums[k, target, "pos"] = (F.col(target) == 1) & train
    row = rows.agg(*[F.count_if(condition).alias(str(i)) for i, condition in enumerate(sums.values())]).first()
    n = dict(zip(sums, row))
    weight = lambda pos, total: max(1.0, (total - pos) / pos) if pos else 1.0
    return {
        (k, t): (n[k, t, "train"], n[k, t, "valid"], weight(n[k, t, "pos"], n[k, t, "train"])) for k, _, _ in folds for t in spec.TARGET_COLS
    }


def _fits(folds: list[tuple], counts: dict, cfg: TrainConfig) -> list[Fit]:
    quantity = replace(cfg.quantity, objective=QTY_OBJECTIVES[cfg.qty_objective])
    fits = []
    for k, first, last in folds:
        for i, target in enumerate(spec.TARGET_COLS):
            params = cfg.purchase if target in spec.PURCHASE_TARGETS else quantity
            fits.append(Fit(f"{k}/{target}", target, _days(first), _days(last), params, counts[k, target][2], cfg.seed + 10 * i + k))
        for i, h in enumerate(spec.HORIZONS if cfg.two_stage else ()):
            fits.append(Fit(f"{k}/cond_{h}", f"cond_{h}", _days(first), _days(last), replace(cfg.quantity, objective="absolute"), seed=cfg.seed + 12 + i))
    return fits


def fold_metrics(fold: FoldModels) -> dict[str, float | None]:
    """AUC of each purchase model and mean absolute error of each quantity model on the fold's scored rows."""
    out = {}
    for target in fold.models:
        score = f"{target}__pred"
        if target in spec.PURCHASE_TARGETS:
            row = metrics.roc_auc(fold.scored, target, score).first()
            out[target] = row["auc"] if row else None
        elif target in spec.QTY_TARGETS:
            row = metrics.mean_absolute_error(fold.scored, target, F.greatest(F.col(score), F.lit(0.0))).first()
            out[target] = row["mae"] if row else None
    return out


def train_folds(features: DataFrame, cfg: TrainConfig, purchase: list[FoldModels] | None = None) -> list[FoldModels]:
    """Models for every fold of ``cfg``; fold 0 validates on the latest weeks.

    Purchase models are taken from ``purchase``, folds trained before on the
    same features and settings, if given. ``features`` are read several times
    and not stored again, so large ones should be a stored table.
    """
    inputs = spec.model_input_cols(cfg.cfg)
    needed = dict.fromkeys([spec.ID, *spec.PAIR_WEEK, *inputs, *spec.TARGET_COLS])
    rows = features.select(*needed).withColumn("day", F.unix_date(spec.WEEK))
    for h, (bought, quantity) in spec.HORIZONS.items():
        label = F.log1p(quantity) if cfg.cond_log1p else F.col(quantity)
        rows = rows.withColumn(f"cond_{h}", F.when(F.col(bought) == 1, label))
    folds = splits.fold_bounds(splits.distinct_weeks(rows), cfg.val_weeks, cfg.cv_folds)
    counts = _counts(rows, folds)
    known = {f"{fold.fold}/{t}": fold.models[t] for fold in purchase or () for t in spec.PURCHASE_TARGETS if t in fold.models}
    fits = [fit for fit in _fits(folds, counts, cfg) if fit.name not in known]
    forests = known | fit_forests(rows, fits, inputs, cfg.deal)
    out = []
    for k, first, last in folds:
        fold = FoldModels(k, {name.split("/", 1)[1]: forest for name, forest in forests.items() if name.startswith(f"{k}/")})
        scored = score_fold(fold, rows.where(F.col("day").between(_days(first), _days(last))), "__pred")
        outputs = [f"{name}__pred" for name in fold.models]
        fold.scored = materialize(scored.select(spec.ID, *spec.PAIR_WEEK, *spec.TARGET_COLS, *outputs), "fold-scores")
        measured = fold_metrics(fold)
        for target in spec.TARGET_COLS:
            n_train, n_valid, _ = counts[k, target]
            forest = fold.models.get(target)
            fold.report.append({
                "target": target, "fold": k, "n_train": n_train, "n_valid": n_valid, "metric": measured.get(target),
                "best_iteration": forest.rounds if forest else 0, "curve": forest.losses if forest else [],
            })
        out.append(fold)
    return out


def score_fold(fold: FoldModels, rows: DataFrame, suffix: str) -> DataFrame:
    """Add this fold's outputs as ``<target><suffix>`` and ``cond_<horizon><suffix>``."""
    return add_predictions(rows, {f"{name}{suffix}": forest for name, forest in fold.models.items()})
