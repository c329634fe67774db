"""Run-setting checks, training-table profiles, quarantine and CSV round trips."""

import pytest

from foldcraft.plans import profiles as Pr
from foldcraft.plans import runs as R
from foldcraft.plans import stored_models as S
from tests.conftest import assert_same, duck_for

CASES = [
    (R.validate_run_configs, R.VALIDATE_RUN_CONFIGS_SQL),
    (R.folds_to_resume, R.FOLDS_TO_RESUME_SQL),
    (Pr.feature_summary_stats, Pr.FEATURE_SUMMARY_STATS_SQL),
    (Pr.column_profile_training, Pr.COLUMN_PROFILE_TRAINING_SQL),
    (Pr.quarantine_training_rows, Pr.QUARANTINE_TRAINING_ROWS_SQL),
    (S.submission_csv_round_trip, S.SUBMISSION_CSV_ROUND_TRIP_SQL),
    (S.csv_scan_sensor_test, S.CSV_SCAN_SENSOR_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES[2:5], ids=[c[0].__name__ for c in CASES[2:5]])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_validation_reasons(spark, sf_dir):
    got = {r.run_id: r.reason for r in R.validate_run_configs(spark, sf_dir).collect()}
    assert all(got[i] is None for i in range(1001, 1021))
    assert got[1021] == "unknown_model" and got[1022] == "unknown_model"
    assert got[1023] == "bad_n_folds" and got[1024] == "unknown_target"
    assert got[1025] == "task_mismatch" and got[1026] == "unknown_metric"
    assert got[1030] == "bad_fold" and got[1031] == "bad_feature"


def test_run_feature_lists(spark, sf_dir):
    rows = R.run_feature_lists(spark, sf_dir).where("run_id = 1002").orderBy("position").collect()
    assert [r.name for r in rows] == ["air_temp_k", "process_temp_k", "speed_rpm", "torque_nm",
                                      "wear_min"]
    assert [r.type for r in rows] == ["DOUBLE", "DOUBLE", "INT", "DOUBLE", "INT"]
    bad = R.run_feature_lists(spark, sf_dir).where("run_id = 1031").collect()
    assert any(r.name == "logged_at" and r.type == "TIMESTAMP" and not r.numeric for r in bad)
    assert R.run_feature_lists(spark, sf_dir).where("run_id = 1024").count() == 0
