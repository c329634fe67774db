"""Jobs over stored held-out scores, compared with their reference SQL."""

import pytest

from foldcraft.plans import heldout as H
from tests.conftest import assert_same, duck_for

CASES = [
    (H.metric_accuracy, H.METRIC_ACCURACY_SQL),
    (H.metric_precision, H.METRIC_PRECISION_SQL),
    (H.metric_recall, H.METRIC_RECALL_SQL),
    (H.metric_f1, H.METRIC_F1_SQL),
    (H.metric_auc, H.METRIC_AUC_SQL),
    (H.metric_logloss, H.METRIC_LOGLOSS_SQL),
    (H.metric_rmse, H.METRIC_RMSE_SQL),
    (H.metric_rmsle, H.METRIC_RMSLE_SQL),
    (H.evaluate_runs, H.EVALUATE_RUNS_SQL),
    (H.fold_metric_spread, H.FOLD_METRIC_SPREAD_SQL),
    (H.cv_leaderboard, H.CV_LEADERBOARD_SQL),
    (H.oof_overall_metrics, H.OOF_OVERALL_METRICS_SQL),
    (H.rmsle_invalid_rows, H.RMSLE_INVALID_ROWS_SQL),
    (H.heldout_coverage_check, H.HELDOUT_COVERAGE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_merge_is_idempotent(spark, sf_dir, duck, tmp_path):
    out = str(tmp_path)
    first = H.merge_heldout_scores(spark, sf_dir, out)
    assert_same(first, duck, H.MERGE_HELDOUT_SCORES_SQL)
    second = H.merge_heldout_scores(spark, sf_dir, out)
    assert_same(second, duck, H.MERGE_HELDOUT_SCORES_SQL)
