"""Cross-validation on targets with any number of classes.

Each row gets an array with the probability of every class, in ascending order of the
classes' names, through fitting, storage, evaluation and submission.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.metrics import class_metrics
from foldcraft.functions.scoring import FoldModel, check_features
from foldcraft.operators import presets
from foldcraft.operators.naive_bayes import class_posteriors
from foldcraft.operators.training_set import TrainingSet, prepare
from foldcraft.plans.cv import K, open_store
from foldcraft.sources.csv import write_csv
from foldcraft.sources.store import ModelStore, scratch_dir
from foldcraft.sources.tables import SPECIMEN_MEASURES, read_table

MODEL = "nb_clf"
SEXES = ("F", "I", "M")


def cross_validate_classes(ts: TrainingSet, store: ModelStore, version: str = "v1") -> DataFrame:
    """Fit naive Bayes per fold, store models and posteriors, and evaluate each fold.

    The store gets each fold's parameters, features and classes, and the held-out
    posteriors of all classes.
    """
    spark, folds = ts.rows.sparkSession, list(range(ts.k))
    fitted = presets.fit_preset(MODEL, ts)
    named = {"model": F.lit(MODEL), "version": F.lit(version)}
    posterior = F.coalesce(*[F.when(F.col("kfold") == f, class_posteriors(
        fitted.extra["params"], f, len(ts.classes))) for f in folds])
    store.save_table("heldout_posteriors", ts.rows.select(
        F.col("id").alias("row_id"), F.col(ts.label).cast("int").alias("truth"),
        posterior.alias("probabilities"), F.col("kfold").alias("fold")).withColumns(named))
    store.save_manifest(MODEL, version, folds, ts.features)
    store.save_table("classes", spark.createDataFrame(
        [(i, c, f) for f in folds for i, c in enumerate(ts.classes)],
        "position int, name string, fold int").withColumns(named))
    store.save_table("nb_params", fitted.params.withColumns(named))
    store.save_model_rows(fitted.model_rows(spark, MODEL, version, folds))
    found = store.table("heldout_posteriors").where(
        (F.col("model") == MODEL) & (F.col("version").cast("string") == version))
    scores = class_metrics(F.col("truth"), F.col("probabilities"))
    return found.groupBy(F.col("fold").cast("int").alias("fold")).agg(
        F.count("*").alias("n_valid"), *[value.alias(name) for name, value in scores.items()])


def predict_classes(store: ModelStore, table: DataFrame, version: str = "v1",
                    id_col: str = "id") -> DataFrame:
    """The id and one column for each class: its mean posterior over the stored fold models.

    All are null where a feature is.
    """
    def stored(name: str, *columns: str) -> list:
        rows = store.table(name).where((F.col("model") == MODEL)
                                       & (F.col("version").cast("string") == version))
        return [tuple(r) for r in rows.select("fold", *columns).collect()]

    classes = [name for _, name in sorted({r[1:] for r in stored("classes", "position", "name")})]
    params = stored("nb_params", "label", "feature", "prior", "mean", "variance")
    folds = sorted({p[0] for p in params})
    check_features([FoldModel(fold=0, features=sorted({p[2] for p in params}))], table.columns)
    each = table.select(id_col, *[class_posteriors(params, f, len(classes)).alias(f"_p{f}")
                                  for f in folds])
    return each.select(id_col, *[
        (sum((F.col(f"_p{f}")[i] for f in folds), F.lit(0.0)) / len(folds)).alias(name)
        for i, name in enumerate(classes)])


def cv_nb_specimen_sex(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-fold cross-validation of naive Bayes on the sex of specimens.

    Also writes a submission with one probability for each sex of every test specimen.
    """
    out_dir = out_dir or scratch_dir(spark, "specimen_sex")
    store = open_store(spark, os.path.join(out_dir, "models"), "specimen_sex")
    table = read_table(spark, data_dir, "specimen_train").where(F.col("Sex").isin(*SEXES))
    ts = prepare(table, SPECIMEN_MEASURES, "Sex", K)
    ts.rows = ts.rows.persist()
    scores = cross_validate_classes(ts, store)
    total = ts.rows.count()
    ts.rows.unpersist()
    path = os.path.join(out_dir, "submission_sex")
    write_csv(predict_classes(store, read_table(spark, data_dir, "specimen_test")), path)
    return scores.select("fold", (F.lit(total) - F.col("n_valid")).alias("n_train"), "n_valid",
                         "accuracy", "logloss")
