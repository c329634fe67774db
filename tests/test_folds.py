"""Fold assignment: golden cases, properties and comparison with reference SQL."""

import pytest
from pyspark.sql import functions as F

from foldcraft.operators import folds as fo
from foldcraft.plans import folds as P
from tests.conftest import assert_same

GOLDEN_Y = [1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(list(enumerate(GOLDEN_Y)), "id long, y int")


@pytest.mark.parametrize("tasks", [1, 4])
def test_golden_contiguous(golden, tasks):
    out = fo.kfold_contiguous(golden.repartition(tasks), 3).orderBy("id").collect()
    assert [r.kfold for r in out] == [0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2]


@pytest.mark.parametrize("tasks", [1, 4])
def test_golden_stratified(golden, tasks):
    out = fo.kfold_stratified(golden.repartition(tasks), "y", 3).orderBy("id").collect()
    assert [r.kfold for r in out] == [0, 0, 1, 2, 0, 0, 1, 1, 1, 2, 2]


def test_classes_by_first_appearance_not_value(spark):
    # Class 1 appears first here, so it is allocated first.
    df = spark.createDataFrame([(i, 1 if i < 4 else 0) for i in range(11)], "id long, y int")
    by_appearance = [r.kfold for r in fo.kfold_stratified(df, "y", 3).orderBy("id").collect()]
    flipped = spark.createDataFrame([(i, 0 if i < 4 else 1) for i in range(11)], "id long, y int")
    other = [r.kfold for r in fo.kfold_stratified(flipped, "y", 3).orderBy("id").collect()]
    assert by_appearance == other


def test_fold_errors(golden):
    with pytest.raises(fo.FoldError):
        fo.kfold_contiguous(golden, 1)
    with pytest.raises(fo.FoldError):
        fo.kfold_contiguous(golden, 12)
    with pytest.raises(fo.FoldError):
        fo.kfold_stratified(golden, "y", 8)


def test_fold_map_and_membership(golden, spark):
    assert fo.fold_map(3) == {0: [1, 2], 1: [0, 2], 2: [0, 1]}
    df = spark.createDataFrame([(1, 0), (2, 2), (3, -1), (4, None), (5, 3)], "id long, kfold int")
    rows = {(r.id, r.train_for) for r in fo.fold_membership(df, 3).collect()}
    assert rows == {(1, 1), (1, 2), (2, 0), (2, 1)}
    roles = {(r.id, r.role) for r in fo.split_roles(df, 0, 3).collect()}
    assert roles == {(1, "valid"), (2, "train")}


def test_repartitioning_does_not_change_folds(spark, sf_dir):
    rows = P.read_table(spark, sf_dir, "sensor_train").select("id", "failed")
    a = fo.kfold_stratified(rows, "failed", 5).groupBy("kfold", "failed").count()
    b = fo.kfold_stratified(rows.repartition(3), "failed", 5) \
        .groupBy("kfold", "failed").count()
    assert sorted(a.collect()) == sorted(b.collect())


CASES = [
    (P.kfold_contiguous_specimen, P.KFOLD_CONTIGUOUS_SPECIMEN_SQL),
    (P.kfold_stratified_sensor, P.KFOLD_STRATIFIED_SENSOR_SQL),
    (P.fold_balance_report, P.FOLD_BALANCE_REPORT_SQL),
    (P.table_profile_specimen, P.TABLE_PROFILE_SPECIMEN_SQL),
    (P.fold_membership, P.FOLD_MEMBERSHIP_SQL),
    (P.split_for_fold, P.SPLIT_FOR_FOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_folded_tables_are_stored(spark, sf_dir, duck, tmp_path):
    spec = P.folded_specimen_train(spark, sf_dir, out_dir=str(tmp_path))
    assert_same(spec, duck, P.FOLDED_SPECIMEN_TRAIN_SQL)
    sens = P.folded_sensor_train(spark, sf_dir, out_dir=str(tmp_path))
    assert_same(sens, duck, P.FOLDED_SENSOR_TRAIN_SQL)
    assert (tmp_path / "folded_sensor_train" / "kfold=0").exists()


def test_approx_contiguous_folds(spark, sf_dir):
    out = P.approx_contiguous_folds(spark, sf_dir)
    n = out.count()
    sizes = {r.kfold: r["count"] for r in out.groupBy("kfold").count().collect()}
    assert set(sizes) == set(range(5))
    assert all(0.99 * n / 5 <= s <= 1.01 * n / 5 for s in sizes.values())
    ranges = out.groupBy("kfold").agg(F.min("id").alias("lo"), F.max("id").alias("hi")) \
        .orderBy("kfold").collect()
    assert all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))


def test_shuffled_kfold_balanced(spark, sf_dir):
    out = P.shuffled_kfold(spark, sf_dir)
    sizes = out.groupBy("table_name", "kfold").count().collect()
    by_table = {}
    for r in sizes:
        by_table.setdefault(r.table_name, []).append(r["count"])
    for counts in by_table.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 2


def test_many_classes_match_the_rule(spark):
    """More classes than one machine should plan for, with keys that repeat."""
    rows = [(i // 2, (i * 7) % 40, float(i)) for i in range(1200)] + [(i, None, 0.0) for i in range(9)]
    table = spark.createDataFrame(rows, "id long, y int, x double")
    got = {}
    for r in fo.kfold_stratified(table, "y", 4).groupBy("y", "kfold").count().collect():
        got.setdefault(r["y"], {})[r["kfold"]] = r["count"]
    firsts, sizes = {}, {}
    for i, y, _ in rows:
        firsts[y] = min(firsts.get(y, i), i)
        sizes[y] = sizes.get(y, 0) + 1
    before = 0
    for y in sorted(sizes, key=lambda y: (firsts[y], sizes[y])):
        assert sum(got[y].values()) == sizes[y]
        assert max(got[y].values()) - min(got[y].get(f, 0) for f in range(4)) <= 1
        before += sizes[y]
    assert before == len(rows)


def test_equal_keys_are_divided_exactly(spark):
    table = spark.createDataFrame([(5, i) for i in range(10)] + [(9, 10)], "id long, n int")
    folds = fo.kfold_contiguous(table, 3).orderBy("kfold").collect()
    assert [r["kfold"] for r in folds] == [0] * 4 + [1] * 4 + [2] * 3
    assert [r["kfold"] for r in folds if r["id"] == 9] == [2]
    assert sorted(r["n"] for r in folds) == list(range(11))
