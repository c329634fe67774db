"""Cross-validation jobs: fold, fit each preset per fold, score held-out rows,
evaluate, and store fold models, feature lists and held-out scores.

All folds of a run are fitted in shared Spark jobs.  Outputs go to a model
store that keeps runs apart: storing a fold replaces it, and a restarted run trains
only folds whose model it has not stored yet.  Reported
metrics are always computed from the stored held-out scores, so a restart
reports the same values as an uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.metrics import check_metric, evaluate, hard_label
from foldcraft.operators import presets as PR
from foldcraft.operators.training_set import TrainingSet, prepare
from foldcraft.sources.store import ModelStore, scratch_dir
from foldcraft.sources.tables import SENSOR_READINGS, SPECIMEN_MEASURES, read_table

K = 5
SENSOR = ("sensor_train", "failed", SENSOR_READINGS)
SPECIMEN = ("specimen_train", "age", SPECIMEN_MEASURES)


@dataclass
class CVResult:
    per_fold: DataFrame        # fold, n_train, n_valid, <metrics...>
    fitted: PR.FittedFolds | None
    store: ModelStore
    training: TrainingSet


def open_store(spark: SparkSession, out_dir: str | None, name: str) -> ModelStore:
    return ModelStore(spark, out_dir or scratch_dir(spark, name))


def training_set(spark: SparkSession, data_dir: str, dataset: str, target: str,
                 features: list[str], k: int) -> TrainingSet:
    """Kept rows of ``dataset`` with folds, persisted for the iterative fits."""
    ts = prepare(read_table(spark, data_dir, dataset), features, target, k)
    ts.rows = ts.rows.persist(StorageLevel.MEMORY_AND_DISK)
    return ts


def _heldout_frame(ts: TrainingSet, scored: DataFrame, run_id: int | None) -> DataFrame:
    score = F.col("score")
    is_clf = ts.task == "binary"
    return scored.select(
        F.lit(run_id).cast("long").alias("run_id"), F.col("kfold").cast("int").alias("fold"),
        F.col("id").cast("long").alias("row_id"), F.col(ts.label).alias("y_true"),
        (hard_label(score) if is_clf else score).alias("y_pred"),
        (score if is_clf else F.lit(None).cast("double")).alias("y_proba"))


def cross_validate(spark: SparkSession, ts: TrainingSet, preset: str, metrics: list[str],
                   store: ModelStore, version: str = "v1", folds: list[int] | None = None,
                   run_id: int | None = None, restart: bool = True,
                   options: dict | None = None) -> CVResult:
    """Fit ``preset`` per fold, store models and held-out scores, evaluate per fold.

    The training rows are released at the end if they were persisted.
    """
    for m in metrics:
        check_metric(m)
    PR.check_preset(preset, ts.task)
    wanted = list(range(ts.k)) if folds is None else list(folds)
    done = store.stored_folds(preset, version) if restart else set()
    todo = [f for f in wanted if f not in done]
    fitted = None
    if todo:
        fitted = PR.fit_preset(preset, ts, todo, options)
        scored = PR.score_heldout(fitted, ts.rows.where(F.col("kfold").isin(todo)))
        store.save_heldout(_heldout_frame(ts, scored, run_id)
                           .withColumn("model", F.lit(preset))
                           .withColumn("version", F.lit(version)))
        store.save_manifest(preset, version, todo, ts.features)
        if fitted.params is not None:
            store.save_table("nb_params", fitted.params
                             .withColumn("model", F.lit(preset))
                             .withColumn("version", F.lit(version)))
        if fitted.forests is not None:
            store.save_table("forests", fitted.forests.withColumn("model", F.lit(preset))
                             .withColumn("version", F.lit(version)))
        store.save_model_rows(fitted.model_rows(spark, preset, version, todo))
    heldout = (store.heldout()
               .where((F.col("model") == preset) & (F.col("version") == version)
                      & F.col("run_id").eqNullSafe(F.lit(run_id)) & F.col("fold").isin(wanted)))
    if "rmsle" in metrics and heldout.where("y_pred <= -1").head(1):
        raise ValueError("rmsle needs predictions above -1")
    values = evaluate(heldout, metrics, by=["fold"], count_col="n_valid")
    n_total = ts.rows.count()
    ts.rows.unpersist()
    per_fold = values.select(
        F.col("fold").cast("int"), (F.lit(n_total) - F.col("n_valid")).alias("n_train"),
        "n_valid", *metrics)
    return CVResult(per_fold, fitted, store, ts)


def _cv_query(spark, data_dir, preset, spec, metrics, out_dir):
    dataset, target, features = spec
    ts = training_set(spark, data_dir, dataset, target, features, K)
    store = open_store(spark, out_dir, f"cv_{preset}")
    res = cross_validate(spark, ts, preset, metrics, store)
    return res.per_fold.select("fold", "n_train", "n_valid", *metrics)


def cv_randomforest_clf(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of the 150-tree random forest classifier on machine failures (AUC)."""
    return _cv_query(spark, data_dir, "randomforest_clf", SENSOR, ["auc"], out_dir)


def cv_extratrees_clf(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of the 200-tree extra-trees classifier (AUC, precision)."""
    return _cv_query(spark, data_dir, "extratrees_clf", SENSOR, ["auc", "precision"], out_dir)


def cv_gradientboost_clf(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of 200-round gradient boosting on machine failures (AUC, recall)."""
    return _cv_query(spark, data_dir, "gradientboost_clf", SENSOR, ["auc", "recall"], out_dir)


def cv_xgboost_clf(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of 1000-round second-order boosting on machine failures (AUC)."""
    return _cv_query(spark, data_dir, "xgboost_clf", SENSOR, ["auc"], out_dir)


def cv_svm(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of the squared-hinge linear SVM with sigmoid-scaled margins (AUC, F1)."""
    return _cv_query(spark, data_dir, "svm", SENSOR, ["auc", "f1"], out_dir)


def cv_logistic_clf(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of L2-penalised logistic regression (AUC, log loss)."""
    return _cv_query(spark, data_dir, "logistic_clf", SENSOR, ["auc", "logloss"], out_dir)


def cv_nb_clf(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of Gaussian naive Bayes (AUC, accuracy, log loss)."""
    return _cv_query(spark, data_dir, "nb_clf", SENSOR, ["auc", "accuracy", "logloss"], out_dir)


def cv_randomforest_reg(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of the 150-tree random forest regressor on specimen age (RMSE)."""
    return _cv_query(spark, data_dir, "randomforest_reg", SPECIMEN, ["rmse"], out_dir)


def cv_extratrees_reg(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of the 200-tree extra-trees regressor on specimen age (RMSE)."""
    return _cv_query(spark, data_dir, "extratrees_reg", SPECIMEN, ["rmse"], out_dir)


def cv_gradientboost_reg(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of 200-round gradient boosting on specimen age (RMSE, unrooted MSLE)."""
    return _cv_query(spark, data_dir, "gradientboost_reg", SPECIMEN, ["rmse", "rmsle"], out_dir)


def cv_xgboost_reg(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of slow-rate 1000-round second-order boosting on age (RMSE, MSLE)."""
    return _cv_query(spark, data_dir, "xgboost_reg", SPECIMEN, ["rmse", "rmsle"], out_dir)


def adversarial_validation_specimen(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Five-fold CV of a boosted classifier that tells test specimens from training ones.

    An AUC near 0.5 means that the two tables look alike, so held-out errors on one
    foretell errors on the other.
    """
    tables = [read_table(spark, data_dir, name).select("id", *SPECIMEN_MEASURES, F.lit(i).alias("is_test"))
              for i, name in enumerate(("specimen_train", "specimen_test"))]
    ts = prepare(tables[0].unionByName(tables[1]), SPECIMEN_MEASURES, "is_test", K, ["is_test", "id"])
    ts.rows = ts.rows.persist(StorageLevel.MEMORY_AND_DISK)
    store = open_store(spark, out_dir, "adversarial")
    return cross_validate(spark, ts, "gradientboost_clf", ["auc"], store).per_fold


# ---- fitted parameters ---------------------------------------------------------------

def nb_fit_params(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  version: str = "v1") -> DataFrame:
    """Naive Bayes priors, means and variances per (fold, class, feature), stored."""
    ts = training_set(spark, data_dir, *SENSOR, K)
    fitted = PR.fit_preset("nb_clf", ts)
    store = open_store(spark, out_dir, "nb_fit_params")
    store.save_table("nb_params", fitted.params.withColumn("model", F.lit("nb_clf"))
                     .withColumn("version", F.lit(version)))
    store.save_model_rows(fitted.model_rows(spark, "nb_clf", version, list(range(K))))
    store.save_manifest("nb_clf", version, list(range(K)), ts.features)
    return (store.table("nb_params")
            .where((F.col("model") == "nb_clf") & (F.col("version") == version))
            .select(F.col("fold").cast("int"), "label", "feature", "prior", "mean", "variance"))


def _coefficients(spark, data_dir, preset) -> DataFrame:
    ts = training_set(spark, data_dir, *SENSOR, K)
    fitted = PR.fit_preset(preset, ts)
    rows = []
    for f, theta in sorted(fitted.extra["thetas"].items()):
        rows += [(f, name, float(theta[j])) for j, name in enumerate(ts.features)]
        rows.append((f, "intercept", float(theta[-1])))
    return spark.createDataFrame(rows, "fold int, term string, coef double")


def logistic_fold_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2-penalised logistic model fitted on each fold's training rows."""
    return _coefficients(spark, data_dir, "logistic_clf")


def svm_fold_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the squared-hinge linear SVM fitted on each fold's training rows."""
    return _coefficients(spark, data_dir, "svm")


def nb_heldout_posteriors(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Out-of-fold class-1 posterior of each kept sensor row, written as a table."""
    ts = training_set(spark, data_dir, *SENSOR, K)
    fitted = PR.fit_preset("nb_clf", ts)
    scored = PR.score_heldout(fitted, ts.rows)
    out = scored.select("id", F.col("kfold").cast("int"),
                        F.col("failed").cast("int").alias("failed"), "score")
    import os
    path = os.path.join(out_dir or scratch_dir(spark, "nb_heldout"), "nb_heldout_posteriors")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def gbt_training_loss_curve(spark: SparkSession, data_dir: str, rounds: int = 200) -> DataFrame:
    """Training mean squared error of the 200-round boosted regressor after each round,
    per specimen fold (round 0 is the variance of age over the training rows)."""
    ts = training_set(spark, data_dir, *SPECIMEN, K)
    fitted = PR.fit_preset("gradientboost_reg", ts, options={"rounds": rounds})
    return fitted.extra["loss_curve"].select("fold", F.col("tree").alias("round"),
                                             F.col("loss").alias("mse"))


# ---- submitted runs --------------------------------------------------------------

class InvalidRunError(ValueError):
    """A run's settings fail a check before any training."""


def run_features(spark: SparkSession, data_dir: str, dataset: str, target: str,
                 exclude: list[str]) -> list[str]:
    """Columns of ``dataset`` in table order other than target, kfold and ``exclude``."""
    cols = read_table(spark, data_dir, dataset).columns
    return [c for c in cols if c != target and c != "kfold" and c not in set(exclude or [])]


def train_run(spark: SparkSession, data_dir: str, run_id: int, store: ModelStore) -> DataFrame:
    """Train one submitted run (all folds, or its one fold) and report per-fold metrics.

    Settings are checked before any training; folds whose model is already
    stored are not trained again, and a rerun replaces a fold's outputs.
    """
    from foldcraft.plans.runs import validate_run_configs

    verdict = validate_run_configs(spark, data_dir).where(F.col("run_id") == run_id).first()
    if verdict is None:
        raise InvalidRunError(f"run {run_id} is not submitted")
    if not verdict["valid"]:
        raise InvalidRunError(f"run {run_id} is invalid: {verdict['reason']}")
    run = read_table(spark, data_dir, "cv_runs").where(F.col("run_id") == run_id).first()
    features = run_features(spark, data_dir, run["dataset"], run["target"], run["exclude"])
    ts = training_set(spark, data_dir, run["dataset"], run["target"], features, run["n_folds"])
    folds = [run["fold"]] if run["fold"] is not None else None
    metric = run["eval_metric"]
    res = cross_validate(spark, ts, run["model"], [metric], store.for_run(run_id),
                         version=run["version"],
                         folds=folds, run_id=run_id, restart=folds is None)
    return res.per_fold.select(F.lit(run_id).cast("long").alias("run_id"), "fold", "n_train",
                               "n_valid", F.lit(metric).alias("metric"),
                               F.col(metric).alias("value"))


def cv_train_all_folds(spark: SparkSession, data_dir: str, run_id: int = 1002,
                       out_dir: str | None = None) -> DataFrame:
    """Run one submitted all-fold cross-validation run end to end."""
    return train_run(spark, data_dir, run_id, open_store(spark, out_dir, f"run_{run_id}"))


def cv_train_one_fold(spark: SparkSession, data_dir: str, run_id: int = 1014,
                      out_dir: str | None = None) -> DataFrame:
    """Launch the one fold a submitted run names: split, fit, score, evaluate, store."""
    return train_run(spark, data_dir, run_id, open_store(spark, out_dir, f"run_{run_id}"))


def run_config_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     run_ids: list[int] | None = None) -> DataFrame:
    """Process submitted runs: reject invalid ones with a reason, train valid ones
    fold by fold into one store, and record each run's outcome."""
    from foldcraft.plans.runs import validate_run_configs

    store = open_store(spark, out_dir, "run_batch")
    verdicts = validate_run_configs(spark, data_dir).collect()
    outcomes = []
    for v in sorted(verdicts, key=lambda r: r["run_id"]):
        if run_ids is not None and v["run_id"] not in run_ids:
            continue
        if not v["valid"]:
            outcomes.append((v["run_id"], "invalid", v["reason"], 0, None))
            continue
        per_fold = train_run(spark, data_dir, v["run_id"], store).collect()
        values = [r["value"] for r in per_fold]
        mean = None if any(x is None for x in values) or not values else \
            sum(values) / len(values)
        outcomes.append((v["run_id"], "done", None, len(per_fold), mean))
    return spark.createDataFrame(
        outcomes, "run_id long, status string, reason string, folds_done int, mean_value double")
