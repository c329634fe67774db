"""Whitened vectors against a plain double-precision solution."""

import numpy as np
import pytest

from foldcraft.llm import jobs, whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), np.ones(12), np.r_[np.ones(20), 1 + 1e-9 * np.arange(10), 3.0],
    np.r_[np.zeros(5), 1e-6, 1.0, 1.0, 1e6]])
def test_eigenvectors_of_close_values(values):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    size = np.abs(values).max()
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * size, rtol=0)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_query_matches_numpy(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).tolist()
    vectors += [vectors[0]] * 50                                  # copies count once in the fit
    odd = [None, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] * 20, []]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(
        7).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = jobs.whitened_vectors(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 350 * 16
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (x - sums / n) @ directions[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    found = got["whitened"].to_numpy().reshape(-1, 16)
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-7)
    assert np.array_equal(got["deviation"][::16], ((n * x - sums) ** 2).sum(axis=1))
    assert np.allclose(got["explained"][:16], values[::-1][:16] / values.sum())
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-10


def test_flat_and_missing_vectors(spark, tmp_path):
    schema = "vec_id long, embedding array<double>"
    flat = spark.createDataFrame([(1, [1.0, 2.0, 0.0]), (2, [1.0, 4.0, 0.0]), (3, None)], schema)
    model = whitening.fit_whitening(flat)
    assert model.n == 2 and len(model.variances) == 1             # one direction varies
    out = flat.select(model.apply(flat["embedding"]).alias("w")).collect()
    assert sorted(round(r["w"][0], 9) for r in out if r["w"]) == [-1, 1] and out[2]["w"] is None
    assert whitening.fit_whitening(flat.where("vec_id = 3")) is None
    flat.where("vec_id = 3").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whitened_vectors(spark, str(tmp_path)).count() == 0
