"""Scoring with stored fold models, compared with reference SQL."""

import pytest
from pyspark.sql import functions as F

from foldcraft.functions import scoring as S
from foldcraft.plans import stored_models as P
from tests.conftest import assert_same

CASES = [
    (P.score_logistic_folds, P.SCORE_LOGISTIC_FOLDS_SQL),
    (P.score_svm_margin, P.SCORE_SVM_MARGIN_SQL),
    (P.score_forest_folds, P.SCORE_FOREST_FOLDS_SQL),
    (P.score_boosted_folds, P.SCORE_BOOSTED_FOLDS_SQL),
    (P.fold_ensemble_predict_svm, P.FOLD_ENSEMBLE_PREDICT_SVM_SQL),
    (P.fold_ensemble_predict_boosted, P.FOLD_ENSEMBLE_PREDICT_BOOSTED_SQL),
    (P.fold_ensemble_predict_reordered, P.FOLD_ENSEMBLE_PREDICT_REORDERED_SQL),
    (P.predict_submission_csv, P.PREDICT_SUBMISSION_CSV_SQL),
    (P.predict_submission_forest, P.PREDICT_SUBMISSION_FOREST_SQL),
    (P.test_projection_by_manifest, P.TEST_PROJECTION_BY_MANIFEST_SQL),
    (P.test_feature_alignment, P.TEST_FEATURE_ALIGNMENT_SQL),
    (P.manifest_consistency, P.MANIFEST_CONSISTENCY_SQL),
    (P.fold_model_manifest, P.FOLD_MODEL_MANIFEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_sigmoid_extremes(spark):
    df = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,)], "m double")
    got = [r.s for r in df.select(S.sigmoid(F.col("m")).alias("s")).collect()]
    assert got == [0.0, 0.5, 1.0]


def test_ensemble_mean_and_duplicate_ids(spark):
    folds = [S.FoldModel(fold=i, features=["x"], intercept=0.0, weights=[0.0], link="sigmoid") for i in range(3)]
    df = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, None)], "id long, x double")
    scored = S.with_fold_scores(df, folds).select("id", S.mean_of_folds(folds).alias("t"))
    rows = sorted((r.id, r.t) for r in scored.collect())
    assert rows == [(1, 0.5), (1, 0.5), (2, None)]


def test_missing_feature_and_fold(spark, sf_dir):
    with pytest.raises(S.MissingFeatureError, match="tool_temp_k"):
        P.fold_ensemble(spark, sf_dir, "svm", "v2")
    with pytest.raises(S.MissingFoldError):
        P.fold_ensemble(spark, sf_dir, "logistic_clf", "v3")


def test_tree_scores_agree_with_a_plain_walk(spark, sf_dir):
    folds, test = P.stored_models(spark, sf_dir, "randomforest_reg", "v1")

    def walk(nodes, row):
        node = nodes[0]
        while node.feature is not None:
            node = nodes[node.left if row[node.feature] <= node.threshold else node.right]
        return node.value

    scored = S.with_fold_scores(test, folds).limit(300).collect()
    for row in scored:
        for m in folds:
            found = row[f"_s{m.fold}"]
            if any(row[f] is None for f in m.features):
                assert found is None
            else:
                assert found == pytest.approx(sum(walk(t, row) for t in m.trees) / len(m.trees))


def test_score_all_stored_versions(spark, sf_dir):
    out = {(r.model, r.version): r for r in P.score_all_stored_versions(spark, sf_dir).collect()}
    assert out[("logistic_clf", "v3")].status == "missing_fold"
    assert out[("gradientboost_reg", "v2")].status == "missing_fold"
    assert out[("svm", "v2")].status == "missing_feature"
    ok = out[("logistic_clf", "v1")]
    assert ok.status == "ok" and ok.n_rows > 0 and 0 <= ok.mean_target <= 1
    assert out[("svm", "v2")].n_rows is None


def test_null_and_nan_features_in_trees(spark):
    from foldcraft.functions.scoring import FoldModel, TreeNode, with_fold_scores

    tree = {0: TreeNode("x", 1.0, 1, 2, None), 1: TreeNode(None, None, None, None, 3.0),
            2: TreeNode(None, None, None, None, 7.0)}
    rows = spark.createDataFrame([(0.5,), (1.0,), (2.0,), (float("nan"),), (None,)], "x double")
    for n_trees in (1, 400):
        model = FoldModel(fold=0, features=["x"], trees=[tree] * n_trees)
        assert [r._s0 for r in with_fold_scores(rows, [model]).collect()] == [3, 3, 7, 7, None]
