"""Calibrated probabilities and tuned thresholds of held-out scores."""

import random

import numpy as np
import pytest

from foldcraft.operators.calibration import best_thresholds, calibrate, pool_violators
from foldcraft.plans import decisions as D
from tests.conftest import assert_same, data_dir, duck_for

SCORES = [0.1, 0.2, 0.35, 0.4, 0.4, 0.7, 0.8, 0.9]
TRUTHS = [0.0, 0.0, 1.0, 0.0, 1.0, 0.0, 1.0, 1.0]
SCHEMA = "run_id long, fold int, row_id long, y_true double, y_proba double"


@pytest.mark.parametrize("job,sql", [
    (D.calibrate_heldout_scores, D.CALIBRATE_HELDOUT_SCORES_SQL),
    (D.tune_threshold_by_fold, D.TUNE_THRESHOLD_BY_FOLD_SQL)])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), duck_for(data_dir(scale)), sql)


def test_calibration_example(spark):
    rows = [(1, i % 5, i, y, s) for i, (s, y) in enumerate(zip(SCORES, TRUTHS, strict=True))]
    rows += [(1, 0, 99, 1.0, None), (None, 0, 100, 1.0, 0.3)]
    got = {r["row_id"]: r["calibrated"] for r in calibrate(
        spark.createDataFrame(rows, SCHEMA), ["run_id"]).collect()}
    assert [got[i] for i in range(8)] == [0, 0, 0.5, 0.5, 0.5, 0.5, 1, 1]
    assert got[99] is None and got[100] == 1


def slow_isotonic(positives, rows):
    """Largest over starts of the smallest mean up to any end, entry by entry."""
    p, n = np.r_[0, np.cumsum(positives)], np.r_[0, np.cumsum(rows)]
    size = len(rows)
    return [max(min((p[b + 1] - p[a]) / (n[b + 1] - n[a]) for b in range(i, size))
                for a in range(i + 1)) for i in range(size)]


def test_any_number_of_partitions_gives_the_same_calibration(spark):
    rnd = random.Random(11)
    rows = [(i % 2, 0, i, float(rnd.random() < 0.1 + 0.6 * s), round(s, 2 + i % 2))
            for i in range(1500) for s in [rnd.random()]]
    table, found = spark.createDataFrame(rows, SCHEMA), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for parts in (1, 7, 40):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            found.append(sorted((r["row_id"], r["calibrated"]) for r in
                                calibrate(table, ["run_id"]).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found[0] == found[1] == found[2]
    for run in (0, 1):
        own = [r for r in rows if r[0] == run]
        scores = sorted({r[4] for r in own})
        counts = [[sum(r[3] for r in own if r[4] == s), sum(r[4] == s for r in own)] for s in scores]
        want = dict(zip(scores, slow_isotonic(*np.array(counts).T), strict=True))
        got = dict(found[0])
        assert all(abs(got[r[2]] - want[r[4]]) < 1e-12 for r in own)
        assert abs(sum(got[r[2]] for r in own) - sum(r[3] for r in own)) < 1e-6


def test_pooled_shares_rise_strictly():
    blocks = pool_violators(np.array([1, 1, 0, 2]), np.array([2, 2, 1, 2]))
    assert blocks.tolist() == [[2, 5, 3], [2, 2, 1]]


def test_thresholds_match_a_full_search(spark):
    rnd = random.Random(5)
    rows = [(run, rnd.randrange(3), i, float(rnd.random() < s), round(s, 1 + run))
            for run in (0, 1) for i in range(200) for s in [rnd.random()]]
    rows += [(2, 0, i, 0.0, 0.5) for i in range(3)]                 # a run with one fold
    rows += [(3, i % 2, i, 0.0, 0.1 * i) for i in range(4)]         # a run without positives
    got = {(r["run_id"], r["fold"]): r["threshold"] for r in
           best_thresholds(spark.createDataFrame(rows, SCHEMA), ["run_id"]).collect()}
    assert {k[0] for k in got} == {0, 1, 3}
    for (run, fold), threshold in got.items():
        others = [(r[4], r[3]) for r in rows if r[0] == run and r[1] != fold]

        def f1(t, others=others):
            hits = sum(y for s, y in others if s > t)
            return 2 * hits / max(1, sum(s > t for s, _ in others) + sum(y for _, y in others))

        assert threshold == max((f1(s), s) for s, _ in others)[1]


def test_threshold_example(spark):
    rows = [(1, 1, i, y, s) for i, (s, y) in enumerate([(0.1, 0.0), (0.4, 0.0), (0.35, 1.0), (0.8, 1.0)])]
    table = spark.createDataFrame([*rows, (1, 0, 9, 1.0, 0.6)], SCHEMA)
    assert best_thresholds(table, ["run_id"]).where("fold = 0").first()["threshold"] == 0.1
