"""Hard negatives against a comparison of all rows, ties and odd rows included."""

import numpy as np
import pytest

from foldcraft.llm import jobs, negatives


@pytest.mark.parametrize("width, largest", [(1, 3), (64, 256), (64, 10 ** 7), (700, 5000)])
def test_scores_are_exact(width, largest):
    rng = np.random.default_rng(width)
    left = rng.integers(-largest, largest, (9, width), endpoint=True)
    right = rng.integers(-largest, largest, (11, width), endpoint=True)
    left[0], right[0], right[1] = largest, largest, -largest
    assert np.array_equal(negatives.exact_scores(left, right), left @ right.T)
    for p in negatives.residue_primes(width, largest ** 2 * width):
        assert width * (p // 2) ** 2 < 1 << 24 and all(p % d for d in range(2, p))


def test_scores_beyond_64_bits_are_refused():
    big = np.full((1, 2), 1 << 40)
    with pytest.raises(ValueError):
        negatives.exact_scores(big, big)


def brute_force(ids, labels, x):
    labels = np.where(ids % 7 == 0, (labels + 1) % 10, labels)
    for i in np.flatnonzero(ids % 100 == 0):
        scores = x @ x[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            hits = [j for j in order if labels[j] != labels[i]
                    and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            for rank, j in enumerate(hits[:5], 1):
                yield tuple(map(int, (ids[i], ids[p], rank, ids[j], scores[p], scores[j])))


def test_query_matches_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS_IN_BLOCK", 150)          # several blocks on both sides
    monkeypatch.setattr(negatives, "ANCHORS_IN_BLOCK", 3)
    rng = np.random.default_rng(6)
    groups = rng.normal(size=(12, 8))
    vectors = groups[rng.integers(0, 12, 900)] + 0.3 * rng.normal(size=(900, 8))
    vectors[200:500] = vectors[100]                               # a third of all rows are equal
    labels = rng.integers(0, 10, 900)
    rows = [(i, v, int(k), "x") for i, (v, k) in enumerate(zip(vectors.tolist(), labels, strict=True))]
    odd = [(1000, None, 1, "x"), (1100, vectors[0].tolist(), None, "x"), (1200, [1.0, None], 2, "x"),
           (1300, [float("nan")] * 8, 3, "x"), (None, vectors[0].tolist(), 3, "x"), rows[0], rows[9]]
    schema = "vec_id long, embedding array<double>, label int, RANK string"
    table = spark.createDataFrame(rows + odd, schema)
    table.repartition(6).write.parquet(str(tmp_path / "embeddings.parquet"))
    want = sorted(brute_force(np.arange(900), labels, np.floor(256 * vectors).astype(np.int64)))
    found = jobs.mined_negatives(spark, str(tmp_path))
    assert want and sorted(map(tuple, found.collect())) == want
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                             "negative_score"]
    empty = table.where("vec_id < 0").select("vec_id", "label", table["embedding"].alias("vector"))
    assert negatives.hard_negatives(empty, empty["vec_id"] == 0).count() == 0
