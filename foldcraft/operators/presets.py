"""Model presets: named learners that fit all cross-validation folds at once.

Each preset returns a :class:`FittedFolds`: it scores every training row with
the model of its own fold (held-out scores) and describes the fold models in
the store's table format (linear weights, tree nodes or parameter tables), so
that stored models score new tables with the same compiled expressions.

Reference settings (see ``PRESET_DEFAULTS``) are the defaults: 150 / 200 trees
for the forests, 200 boosting rounds of depth 3 at rate 0.1, 1000 rounds of
depth 6 for second-order boosting, unit L2 penalty for the linear models.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.scoring import FoldModel, fold_score_expr
from foldcraft.operators import boosting, forest, linear, naive_bayes
from foldcraft.operators.training_set import TrainingSet

CLASSIFIERS = ("randomforest_clf", "extratrees_clf", "gradientboost_clf", "xgboost_clf", "svm",
               "logistic_clf", "nb_clf")
REGRESSORS = ("randomforest_reg", "extratrees_reg", "gradientboost_reg", "xgboost_reg")
PRESETS = CLASSIFIERS + REGRESSORS

PRESET_DEFAULTS: dict[str, dict] = {
    "randomforest_clf": {"n_trees": 150, "max_features": "sqrt", "bootstrap": True},
    "extratrees_clf": {"n_trees": 200, "max_features": "sqrt"},
    "gradientboost_clf": {"rounds": 200, "depth": 3, "rate": 0.1},
    "xgboost_clf": {"rounds": 1000, "depth": 6, "rate": 0.3, "l2": 1.0},
    "svm": {},
    "logistic_clf": {},
    "nb_clf": {"smoothing": 1e-9},
    "randomforest_reg": {"n_trees": 150, "max_features": "all", "bootstrap": True},
    "extratrees_reg": {"n_trees": 200, "max_features": "all"},
    "gradientboost_reg": {"rounds": 200, "depth": 3, "rate": 0.1},
    "xgboost_reg": {"rounds": 1000, "depth": 6, "rate": 0.001, "l2": 1.0},
}
SEED = 7
BOOSTED = ("gradientboost_clf", "gradientboost_reg", "xgboost_clf", "xgboost_reg")
TREE_PRESETS = forest.PRESETS + BOOSTED
#: Boosted trees are small, so a task scores more of them than of full-grown ones.
BOOSTED_TREES_IN_PART = 250


def tree_scoring(preset: str) -> dict:
    """How :func:`forest.score_with_forests` scores with the trees of ``preset``."""
    if preset not in BOOSTED:
        return {}
    return {"boosted": True, "sigmoid": preset in CLASSIFIERS,
            "trees_in_part": BOOSTED_TREES_IN_PART}


class PresetError(ValueError):
    """Unknown preset, or a preset used for the wrong task."""


@dataclass
class FittedFolds:
    """Fold models of one preset, fitted on a training set."""

    preset: str
    task: str
    features: list[str]
    folds: dict[int, FoldModel] = field(default_factory=dict)
    params: DataFrame | None = None          # extra per-fold parameter table
    forests: DataFrame | None = None         # grown trees, one row each
    extra: dict = field(default_factory=dict)

    def heldout_score(self) -> Column:
        """Score of each row under the model of its own fold (expression models)."""
        expr = None
        for f, m in sorted(self.folds.items()):
            e = fold_score_expr(m)
            expr = F.when(F.col("kfold") == f, e) if expr is None else \
                expr.when(F.col("kfold") == f, e)
        return expr

    def score_heldout(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with kfold) plus ``score`` from the row's own fold model."""
        if self.forests is not None:
            return forest.score_with_forests(rows, self.forests, self.features, F.array("kfold"),
                                             **tree_scoring(self.preset))
        return rows.withColumn("score", self.heldout_score())

    def model_rows(self, spark: SparkSession, model: str, version: str,
                   fitted: list[int]) -> DataFrame:
        """Stored-model rows: model_file, task, features, intercept, weights, n_trees.

        Every fold in ``fitted`` gets one; models kept in a parameter table of
        their own have neither weights nor trees in it.
        """
        from foldcraft.sources.store import MODEL_ROW_SCHEMA, model_file_name
        rows = []
        for f, m in sorted(self.folds.items()):
            rows.append((model_file_name(model, f, version), self.task, list(m.features),
                         float(m.intercept) if m.is_linear else None,
                         [float(w) for w in m.weights] if m.is_linear else None,
                         None if m.is_linear else len(m.trees), model, version, int(f)))
        for f in sorted(set(fitted) - set(self.folds)):
            rows.append((model_file_name(model, f, version), self.task, list(self.features),
                         None, None, self.extra.get("n_trees"), model, version, int(f)))
        return spark.createDataFrame(rows, MODEL_ROW_SCHEMA)


def check_preset(name: str, task: str | None = None) -> str:
    if name not in PRESETS:
        raise PresetError(f"unknown model preset {name!r}")
    if task == "regression" and name not in REGRESSORS:
        raise PresetError(f"{name} is a classifier; the target is floating point")
    if task == "binary" and name in REGRESSORS:
        raise PresetError(f"{name} is a regressor; the target is not floating point")
    return name


def _fit_linear(ts: TrainingSet, kind: str, folds: list[int], preset: str) -> FittedFolds:
    thetas = linear.fit_all_folds(ts, kind, folds=folds)
    out = FittedFolds(preset, ts.task, ts.features)
    for f, theta in thetas.items():
        out.folds[f] = FoldModel(fold=f, features=list(ts.features), intercept=float(theta[-1]),
                                 weights=[float(w) for w in theta[:-1]], link="sigmoid")
    out.extra["thetas"] = thetas
    return out


def _fit_nb(ts: TrainingSet, folds: list[int], opts: dict) -> FittedFolds:
    params = [p for p in naive_bayes.fit_all_folds(ts, opts.get("smoothing", 1e-9))
              if p[0] in folds]
    out = FittedFolds("nb_clf", ts.task, ts.features)
    spark = ts.rows.sparkSession
    out.params = naive_bayes.params_frame(spark, params)
    out.extra["params"] = params

    def score(_f=None):
        return naive_bayes.heldout_posterior(params, ts.k)

    out.extra["score"] = score
    return out


def fit_preset(preset: str, ts: TrainingSet, folds: list[int] | None = None,
               options: dict | None = None, seed: int = SEED) -> FittedFolds:
    """Fit ``preset`` on every fold of ``folds`` (default: all) in shared Spark jobs."""
    check_preset(preset, ts.task)
    if preset != "nb_clf" and len(ts.classes or []) > 2:
        raise PresetError(f"{preset} tells two classes apart, not {len(ts.classes)}")
    folds = list(range(ts.k)) if folds is None else list(folds)
    opts = {**PRESET_DEFAULTS[preset], **(options or {})}
    if preset == "logistic_clf":
        return _fit_linear(ts, "logistic", folds, preset)
    if preset == "svm":
        return _fit_linear(ts, "squared_hinge", folds, preset)
    if preset == "nb_clf":
        return _fit_nb(ts, folds, opts)
    if preset in BOOSTED:
        trees = boosting.fit_boosted(ts, folds, "xgb" if preset.startswith("xgboost") else "gbt",
                                     **opts)
        return FittedFolds(preset, ts.task, ts.features, forests=trees.drop("loss"),
                           extra={"n_trees": opts["rounds"] + 1,
                                  "loss_curve": trees.select("fold", "tree", "loss")})
    if preset in forest.PRESETS:
        return FittedFolds(preset, ts.task, ts.features,
                           forests=forest.fit_forests(preset, ts, folds, opts, seed),
                           extra={"n_trees": int(opts["n_trees"])})
    raise PresetError(f"unknown model preset {preset!r}")


def score_heldout(fitted: FittedFolds, rows: DataFrame) -> DataFrame:
    """Held-out scores: each row of ``rows`` scored by the model of its own fold."""
    if "score" in fitted.extra:
        return rows.withColumn("score", fitted.extra["score"]())
    return fitted.score_heldout(rows)
