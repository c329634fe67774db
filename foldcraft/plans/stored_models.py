"""Jobs that read stored fold models and score test tables with them.

Fold models live in a ``fold_models`` table (one row per stored fold: ordered
feature list and, for linear models, intercept and weights) and a
``fold_trees`` table (tree nodes of tree models).  Models with task ``binary``
score the sensor test table; ``regression`` models the specimen test table.
Each fold model is compiled into a column expression
(:mod:`foldcraft.functions.scoring`), so scoring any number of fold models is
one pass over the test rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.scoring import (FoldModel, MissingFeatureError, MissingFoldError,
                                         TreeNode, check_features, check_folds,
                                         fold_score_rows, mean_of_folds, with_fold_scores)
from foldcraft.operators import forest, presets
from foldcraft.sources.csv import write_submission_csv
from foldcraft.sources.store import scratch_dir
from foldcraft.sources.tables import TEST_TABLE_FOR_TASK, read_table

K = 5
# Stored model rows / tree nodes the scorer reads into one expression at most.
MAX_MODEL_ROWS = 100_000
MAX_TREE_NODES = 5_000_000
BOOSTED_PREFIXES = ("gradientboost", "xgboost")


def combine_for(model: str) -> str:
    """Boosted trees add up; forests average."""
    return "sum" if model.startswith(BOOSTED_PREFIXES) else "mean"


def link_for(model: str, task: str, linear: bool) -> str:
    """Class-1 score of a binary model: sigmoid of a margin (linear, boosted)."""
    if task == "binary" and (linear or model.startswith(BOOSTED_PREFIXES)):
        return "sigmoid"
    return "identity"


def load_fold_models(models: DataFrame, trees: DataFrame | None, model: str,
                     version: str) -> tuple[list[FoldModel], str | None]:
    """Read the fold models of (model, version) and their tree nodes.

    The model tables are small next to the data they score; both reads are
    bounded and fail instead of pulling an unbounded table to the driver.
    """
    rows = (models.where((F.col("model") == model) & (F.col("version") == version))
            .select("model_file", "fold", "task", "features", "intercept", "weights")
            .limit(MAX_MODEL_ROWS + 1).collect())
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"more than {MAX_MODEL_ROWS} stored rows for {model} {version}")
    task = rows[0]["task"] if rows else None
    node_map: dict[str, list[dict[int, TreeNode]]] = {}
    tree_files = [r["model_file"] for r in rows if r["weights"] is None]
    if tree_files and trees is not None:
        nodes = (trees.where(F.col("model_file").isin(tree_files))
                 .select("model_file", "tree", "node", "feature", "threshold", "left",
                         "right", "value")
                 .limit(MAX_TREE_NODES + 1).collect())
        if len(nodes) > MAX_TREE_NODES:
            raise ValueError(f"{model} {version} has more than {MAX_TREE_NODES} tree nodes")
        by_tree: dict[tuple, dict[int, TreeNode]] = {}
        for n in nodes:
            by_tree.setdefault((n["model_file"], n["tree"]), {})[n["node"]] = TreeNode(
                n["feature"], n["threshold"], n["left"], n["right"], n["value"])
        for (mf, tree), tnodes in sorted(by_tree.items()):
            node_map.setdefault(mf, []).append(tnodes)
    out = []
    for r in sorted(rows, key=lambda r: r["fold"]):
        linear = r["weights"] is not None
        out.append(FoldModel(
            fold=r["fold"], features=list(r["features"]),
            intercept=r["intercept"], weights=list(r["weights"]) if linear else None,
            trees=node_map.get(r["model_file"], []), combine=combine_for(model),
            link=link_for(model, r["task"], linear)))
    return out, task


def stored_models(spark: SparkSession, data_dir: str, model: str, version: str,
                  k: int | None = K) -> tuple[list[FoldModel], DataFrame]:
    """Fold models of (model, version) and the test table they score, checked."""
    models_df = read_table(spark, data_dir, "fold_models")
    trees_df = read_table(spark, data_dir, "fold_trees")
    folds, task = load_fold_models(models_df, trees_df, model, version)
    if not folds:
        raise MissingFoldError(f"no stored fold model of {model} {version}")
    if k is not None:
        check_folds(folds, k)
    test = read_table(spark, data_dir, TEST_TABLE_FOR_TASK[task])
    check_features(folds, test.columns)
    return folds, test


def _fold_scores(spark, data_dir, model, version, score_name) -> DataFrame:
    folds, test = stored_models(spark, data_dir, model, version)
    return fold_score_rows(test, folds, ["id", "requested_at"], score_name)


def score_logistic_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of every sensor test row under each logistic_clf v1 fold model."""
    return _fold_scores(spark, data_dir, "logistic_clf", "v1", "score")


def score_svm_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigmoid of the uncalibrated margin of each svm v1 fold model, per sensor test row."""
    return _fold_scores(spark, data_dir, "svm", "v1", "score")


def score_forest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each randomforest_reg v1 fold model's prediction (mean of trees) per specimen test row."""
    return _fold_scores(spark, data_dir, "randomforest_reg", "v1", "prediction")


def score_boosted_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gradientboost_reg v1 fold model's prediction (sum of trees) per specimen test row."""
    return _fold_scores(spark, data_dir, "gradientboost_reg", "v1", "prediction")


def fold_ensemble(spark: SparkSession, data_dir: str, model: str, version: str,
                  k: int = K, keep: list[str] | None = None) -> DataFrame:
    """Unweighted mean of the k fold models' scores for each test row.

    Rows keep their identity: two test rows with one id stay two rows.
    """
    folds, test = stored_models(spark, data_dir, model, version, k)
    keep = keep or ["id"]
    scored = with_fold_scores(test, folds)
    return scored.select(*keep, mean_of_folds(folds).alias("target"))


def _submission(spark, data_dir, model, version, name, out_dir) -> DataFrame:
    sub = fold_ensemble(spark, data_dir, model, version)
    path = os.path.join(out_dir or scratch_dir(spark, name), name)
    return write_submission_csv(spark, sub, path)


def fold_ensemble_predict_svm(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Submission: mean of the five svm v1 fold scores per sensor test row."""
    return _submission(spark, data_dir, "svm", "v1", "submission_svm_v1", out_dir)


def fold_ensemble_predict_boosted(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Submission: mean of the five gradientboost_reg v1 predictions per specimen test row."""
    return _submission(spark, data_dir, "gradientboost_reg", "v1",
                       "submission_gradientboost_reg_v1", out_dir)


def fold_ensemble_predict_reordered(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Submission of logistic_clf v2, whose stored feature order differs from the table's."""
    return _submission(spark, data_dir, "logistic_clf", "v2", "submission_logistic_clf_v2",
                       out_dir)


def predict_submission_csv(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Submission file of the logistic_clf v1 fold ensemble over the sensor test table."""
    return _submission(spark, data_dir, "logistic_clf", "v1", "submission_logistic_clf_v1",
                       out_dir)


def predict_submission_forest(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Submission file of the randomforest_reg v1 fold ensemble over the specimen test table."""
    return _submission(spark, data_dir, "randomforest_reg", "v1",
                       "submission_randomforest_reg_v1", out_dir)


def test_projection_by_manifest(spark: SparkSession, data_dir: str,
                                model_file: str = "logistic_clf_0_v2") -> DataFrame:
    """The sensor test table projected on id and one stored model's feature list, in order."""
    models = read_table(spark, data_dir, "fold_models")
    row = models.where(F.col("model_file") == model_file).select("features", "task").first()
    if row is None:
        raise MissingFoldError(f"model {model_file!r} is not stored")
    test = read_table(spark, data_dir, TEST_TABLE_FOR_TASK[row["task"]])
    for name in row["features"]:
        if name not in test.columns:
            raise MissingFeatureError(f"feature {name!r} is not a column of the test table")
    return test.select("id", *row["features"])


def test_feature_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored fold model: how many listed features the test table it scores lacks."""
    models = read_table(spark, data_dir, "fold_models")
    cols = {task: read_table(spark, data_dir, t).columns
            for task, t in TEST_TABLE_FOR_TASK.items()}
    test_cols = F.when(F.col("task") == "binary", F.array(*[F.lit(c) for c in cols["binary"]])) \
        .otherwise(F.array(*[F.lit(c) for c in cols["regression"]]))
    missing = F.filter("features", lambda f: ~F.array_contains(test_cols, f))
    return models.select(
        "model_file", F.size("features").cast("int").alias("n_features"),
        F.size(missing).cast("int").alias("n_missing"),
        F.try_element_at(missing, F.lit(1)).alias("first_missing"))


def manifest_consistency(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Per stored model version: folds present, missing folds and one shared feature list."""
    models = read_table(spark, data_dir, "fold_models")
    expected = F.sequence(F.lit(0), F.lit(k - 1))
    agg = models.groupBy("model", "version").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.array_sort(F.collect_set("fold")).alias("_folds"),
        F.count_distinct(F.to_json("features")).alias("_lists"))
    return agg.select(
        "model", "version", "n_folds",
        (F.col("_folds") == expected).alias("complete"),
        F.array_sort(F.array_except(expected, F.col("_folds"))).alias("missing"),
        (F.col("_lists") == 1).alias("same_features"))


def fold_model_manifest(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Ordered feature list of every stored fold model, written as a manifest table."""
    models = read_table(spark, data_dir, "fold_models")
    manifest = models.select("model", "version", "fold",
                             F.posexplode("features").alias("position", "name")) \
        .withColumn("position", F.col("position").cast("int"))
    path = os.path.join(out_dir or scratch_dir(spark, "manifest"), "manifest")
    manifest.write.mode("errorifexists").partitionBy("model", "version").parquet(path)
    return spark.read.parquet(path).select("model", "version", "fold", "position", "name")


def score_all_stored_versions(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Try every stored model version on its test table; report status and score summary."""
    models = read_table(spark, data_dir, "fold_models")
    trees = read_table(spark, data_dir, "fold_trees")
    versions = [(r["model"], r["version"]) for r in
                models.select("model", "version").distinct().collect()]
    statuses, summaries = [], []
    for model, version in sorted(versions):
        folds, task = load_fold_models(models, trees, model, version)
        status = "ok"
        try:
            check_folds(folds, k)
        except MissingFoldError:
            status = "missing_fold"
        test = read_table(spark, data_dir, TEST_TABLE_FOR_TASK[task])
        if status == "ok":
            try:
                check_features(folds, test.columns)
            except MissingFeatureError:
                status = "missing_feature"
        statuses.append((model, version, status))
        if status == "ok":
            scored = with_fold_scores(test, folds).select(mean_of_folds(folds).alias("t"))
            summaries.append(scored.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(F.col("t").isNull(), 1)).alias("n_null"),
                F.avg("t").alias("mean_target")).select(
                    F.lit(model).alias("model"), F.lit(version).alias("version"), "*"))
    status_df = spark.createDataFrame(statuses, "model string, version string, status string")
    if summaries:
        summary = summaries[0]
        for s in summaries[1:]:
            summary = summary.unionByName(s)
        status_df = status_df.join(summary, ["model", "version"], "left")
    else:
        status_df = status_df.select("*", F.lit(None).cast("long").alias("n_rows"),
                                     F.lit(None).cast("long").alias("n_null"),
                                     F.lit(None).cast("double").alias("mean_target"))
    return status_df.select("model", "version", "status", "n_rows", "n_null", "mean_target")


# Reference SQL (DuckDB dialect).  Test rows have no unique key, so each gets a
# row number; values are unpivoted to (row, feature, value) and joined with the
# stored feature lists, and trees are walked with a recursive query.

def _linear_fold_sql(model: str, version: str) -> str:
    return f"""
t AS (SELECT row_number() OVER () AS rid, * FROM sensor_test),
v AS (UNPIVOT (SELECT rid, torque_nm::DOUBLE AS torque_nm, speed_rpm::DOUBLE AS speed_rpm,
                      air_temp_k::DOUBLE AS air_temp_k, wear_min::DOUBLE AS wear_min,
                      process_temp_k::DOUBLE AS process_temp_k FROM t)
      ON torque_nm, speed_rpm, air_temp_k, wear_min, process_temp_k INTO NAME name VALUE x),
m AS (SELECT fold, intercept, unnest(features) AS name, unnest(weights) AS w
      FROM fold_models WHERE model = '{model}' AND version = '{version}'),
nf AS (SELECT DISTINCT fold, intercept FROM m),
s AS (SELECT t.rid, nf.fold,
             CASE WHEN count(v.x) = (SELECT count(*) FROM m WHERE m.fold = nf.fold)
                  THEN 1 / (1 + exp(-(nf.intercept + sum(m.w * v.x)))) END AS score
      FROM t JOIN nf ON true
      LEFT JOIN m ON m.fold = nf.fold
      LEFT JOIN v ON v.rid = t.rid AND v.name = m.name
      GROUP BY t.rid, nf.fold, nf.intercept)"""


def _tree_fold_sql(model: str, version: str, combine: str) -> str:
    agg = "avg" if combine == "mean" else "sum"
    return f"""
t AS (SELECT row_number() OVER () AS rid, * FROM specimen_test),
v AS (UNPIVOT (SELECT rid, width_mm, length_mm, height_mm, shell_g, mass_g, flesh_g, organ_g
               FROM t)
      ON width_mm, length_mm, height_mm, shell_g, mass_g, flesh_g, organ_g
      INTO NAME name VALUE x),
m AS (SELECT model_file, fold, features FROM fold_models
      WHERE model = '{model}' AND version = '{version}'),
ft AS (SELECT DISTINCT * FROM fold_trees WHERE model_file IN (SELECT model_file FROM m)),
walk AS (
  SELECT t.rid, ft.model_file, ft.tree, 0 AS node FROM t
  JOIN (SELECT DISTINCT model_file, tree FROM ft) ft ON true
  UNION ALL
  SELECT w.rid, w.model_file, w.tree,
         CASE WHEN v.x <= n.threshold THEN n."left" ELSE n."right" END
  FROM walk w
  JOIN ft n ON n.model_file = w.model_file AND n.tree = w.tree AND n.node = w.node
  JOIN v ON v.rid = w.rid AND v.name = n.feature
  WHERE n.feature IS NOT NULL),
leaf AS (SELECT w.rid, w.model_file, w.tree, n.value FROM walk w
         JOIN ft n ON n.model_file = w.model_file AND n.tree = w.tree AND n.node = w.node
         WHERE n.feature IS NULL),
nn AS (SELECT rid, count(*) AS k FROM v GROUP BY rid),
s AS (SELECT t.rid, m.fold,
             CASE WHEN coalesce(nn.k, 0) = 7 THEN {agg}(leaf.value) END AS score
      FROM t JOIN m ON true LEFT JOIN nn ON nn.rid = t.rid
      LEFT JOIN leaf ON leaf.rid = t.rid AND leaf.model_file = m.model_file
      GROUP BY t.rid, m.fold, nn.k)"""


SCORE_LOGISTIC_FOLDS_SQL = "WITH " + _linear_fold_sql("logistic_clf", "v1") + """
SELECT t.id, t.requested_at, s.fold, s.score FROM s JOIN t USING (rid)"""

SCORE_SVM_MARGIN_SQL = "WITH " + _linear_fold_sql("svm", "v1") + """
SELECT t.id, t.requested_at, s.fold, s.score FROM s JOIN t USING (rid)"""

SCORE_FOREST_FOLDS_SQL = "WITH RECURSIVE " + _tree_fold_sql("randomforest_reg", "v1", "mean") + """
SELECT t.id, t.requested_at, s.fold, s.score AS prediction FROM s JOIN t USING (rid)"""

SCORE_BOOSTED_FOLDS_SQL = "WITH RECURSIVE " + _tree_fold_sql("gradientboost_reg", "v1", "sum") + """
SELECT t.id, t.requested_at, s.fold, s.score AS prediction FROM s JOIN t USING (rid)"""

_ENSEMBLE_TAIL = """
SELECT t.id, CASE WHEN count(s.score) = count(*) THEN avg(s.score) END AS target
FROM s JOIN t USING (rid) GROUP BY t.rid, t.id"""

FOLD_ENSEMBLE_PREDICT_SVM_SQL = "WITH " + _linear_fold_sql("svm", "v1") + _ENSEMBLE_TAIL
FOLD_ENSEMBLE_PREDICT_REORDERED_SQL = ("WITH " + _linear_fold_sql("logistic_clf", "v2") +
                                       _ENSEMBLE_TAIL)
PREDICT_SUBMISSION_CSV_SQL = "WITH " + _linear_fold_sql("logistic_clf", "v1") + _ENSEMBLE_TAIL
FOLD_ENSEMBLE_PREDICT_BOOSTED_SQL = ("WITH RECURSIVE " +
                                     _tree_fold_sql("gradientboost_reg", "v1", "sum") +
                                     _ENSEMBLE_TAIL)
PREDICT_SUBMISSION_FOREST_SQL = ("WITH RECURSIVE " +
                                 _tree_fold_sql("randomforest_reg", "v1", "mean") +
                                 _ENSEMBLE_TAIL)

TEST_PROJECTION_BY_MANIFEST_SQL = """
SELECT id, wear_min, torque_nm, speed_rpm, air_temp_k, process_temp_k FROM sensor_test"""

TEST_FEATURE_ALIGNMENT_SQL = """
WITH cols AS (
  SELECT 'binary' AS task, column_name AS name FROM (DESCRIBE sensor_test)
  UNION ALL SELECT 'regression', column_name FROM (DESCRIBE specimen_test)),
f AS (SELECT model_file, task, unnest(features) AS name,
             generate_subscripts(features, 1) AS pos FROM fold_models),
miss AS (SELECT f.* FROM f WHERE NOT EXISTS (
           SELECT 1 FROM cols c WHERE c.task = f.task AND c.name = f.name))
SELECT m.model_file, len(m.features)::INT AS n_features,
       (SELECT count(*) FROM miss WHERE miss.model_file = m.model_file)::INT AS n_missing,
       (SELECT name FROM miss WHERE miss.model_file = m.model_file ORDER BY pos LIMIT 1)
         AS first_missing
FROM fold_models m"""

MANIFEST_CONSISTENCY_SQL = """
SELECT model, version, count(*)::INT AS n_folds,
       list_sort(list_distinct(list(fold))) = [0, 1, 2, 3, 4] AS complete,
       list_sort(list_filter([0, 1, 2, 3, 4], lambda x: NOT list_contains(list(fold), x))) AS missing,
       count(DISTINCT features) = 1 AS same_features
FROM fold_models GROUP BY model, version"""

FOLD_MODEL_MANIFEST_SQL = """
SELECT model, version, fold, (generate_subscripts(features, 1) - 1)::INT AS position,
       unnest(features) AS name FROM fold_models"""


def submission_csv_round_trip(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write the logistic_clf v1 submission as headed CSV and read it back with inferred types.

    Inference may read small ids as INT; they are widened to BIGINT, and any
    other type change is an error.
    """
    from foldcraft.sources.csv import SUBMISSION_SCHEMA, read_csv, widen_to, write_csv

    sub = fold_ensemble(spark, data_dir, "logistic_clf", "v1")
    path = os.path.join(out_dir or scratch_dir(spark, "round_trip"), "submission")
    write_csv(sub, path)
    return widen_to(read_csv(spark, path, infer=True), SUBMISSION_SCHEMA)


def csv_scan_sensor_test(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Sensor test rows written as headed CSV, then scanned back with inferred types."""
    from foldcraft.sources.csv import read_csv, widen_to, write_csv

    test = read_table(spark, data_dir, "sensor_test")
    path = os.path.join(out_dir or scratch_dir(spark, "csv_scan"), "sensor_test_csv")
    write_csv(test, path)
    return widen_to(read_csv(spark, path, infer=True), test.schema)


SUBMISSION_CSV_ROUND_TRIP_SQL = PREDICT_SUBMISSION_CSV_SQL

CSV_SCAN_SENSOR_TEST_SQL = """
SELECT id, product_code, machine_type, torque_nm, speed_rpm, air_temp_k, wear_min,
       process_temp_k, requested_at FROM sensor_test"""


def predict_from_store(spark: SparkSession, store_root: str, table: DataFrame, model: str,
                       version: str, k: int = K, keep: list[str] | None = None,
                       run: int | str | None = None) -> DataFrame:
    """Fold-ensemble scores of ``table`` from a model store written by cross-validation.

    Linear models compile to expressions, boosted trees score rows where they are, and
    forests meet blocks of the table in a shuffle.  ``target`` is the unweighted mean of the k fold scores.  ``run``
    names the run whose models score, if they belong to one.
    """
    from foldcraft.sources.store import ModelStore

    store = ModelStore(spark, store_root, run)
    keep = keep or ["id"]
    models = store.models()
    if models is None:
        raise MissingFoldError(f"no models stored under {store_root}")
    if model == "nb_clf":
        return _predict_naive_bayes(store, table, version, k, keep)
    if model in presets.TREE_PRESETS:
        return _predict_forest(store, table, model, version, k, keep)
    folds, _ = load_fold_models(models, None, model, version)
    check_folds(folds, k)
    check_features(folds, table.columns)
    return with_fold_scores(table, folds).select(*keep, mean_of_folds(folds).alias("target"))


def _predict_naive_bayes(store, table: DataFrame, version: str, k: int,
                         keep: list[str]) -> DataFrame:
    """Mean class-1 posterior of the stored naive Bayes folds; null if a feature is."""
    from foldcraft.operators.naive_bayes import positive_posterior

    stored = store.stored_folds("nb_clf", version)
    if stored != set(range(k)):
        raise MissingFoldError(f"fold models of 0..{k - 1} are not all stored")
    rows = store.table("nb_params").where(
        (F.col("model") == "nb_clf") & (F.col("version").cast("string") == version))
    params = [tuple(r) for r in rows.select("fold", "label", "feature", "prior", "mean",
                                            "variance").collect()]
    features = sorted({p[2] for p in params})
    check_features([FoldModel(fold=0, features=features)], table.columns)
    total = sum((positive_posterior(params, f) for f in range(1, k)), positive_posterior(params, 0))
    whole = F.forall(F.array(*[F.col(c).isNotNull() for c in features]), lambda x: x)
    return table.select(*keep, F.when(whole, total / F.lit(float(k))).alias("target"))


def _predict_forest(store, table: DataFrame, model: str, version: str, k: int,
                    keep: list[str]) -> DataFrame:
    """Mean over the stored tree models of all folds; null if a feature is."""
    if store.stored_folds(model, version) != set(range(k)):
        raise MissingFoldError(f"fold models of 0..{k - 1} are not all stored")
    of_model = (F.col("model") == model) & (F.col("version").cast("string") == version)
    features = [r["name"] for r in store.manifest().where(of_model & (F.col("fold") == 0))
                .orderBy("position").collect()]
    check_features([FoldModel(fold=0, features=features)], table.columns)
    scored = forest.score_with_forests(
        table.select(*dict.fromkeys([*keep, *features])), store.table("forests").where(of_model),
        features, F.array(*[F.lit(f) for f in range(k)]), **presets.tree_scoring(model))
    return scored.select(*keep, F.col("score").alias("target"))
