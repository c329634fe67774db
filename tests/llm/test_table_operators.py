"""Mixing, vectors, chat examples and the pipeline, on small rows with odd ones among them."""

import random
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from foldcraft.llm import chat, jobs, mixing, vectors


def test_targets_and_mix(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", "b", "b", "c", None]), rnd.randint(0, 90), "x") for i in range(600)]
    rows += [(None, "a", None, "x"), (5, "tiny", 4, "x"), (6, "none", 0, "x")]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, TARGET string")
    sizes = defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size or 0
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1.0 for i, s in enumerate(names)}
    want, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = left / sum(weight[s] for s in names if s not in full)
        more = {s for s in names if s not in full and share * weight[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    want = {s: 3 * sizes[s] if s in full else share * weight[s] for s in names}
    runs = []
    for tasks in (1, 6):
        got = jobs.source_mix(table.repartition(tasks)).collect()
        runs.append(sorted(map(str, got)))
        assert len(got) == len(rows) and all(0 <= r["copies"] <= 3 for r in got)
        taken = defaultdict(int)
        for r in got:
            taken[r["source"]] += r["size"] * r["copies"]
            assert abs(r["target"] - want[r["source"]]) < 1e-6
        assert all(abs(taken[s] - want[s]) <= max(2, 0.01 * want[s]) for s in names)
    assert runs[0] == runs[1]


def test_starting_rates_tilt_the_mix(spark):
    table = spark.createDataFrame([(i, "s", 10, 2.0 if i % 2 else 0.5) for i in range(400)],
                                  "doc_id long, source string, size long, start double")
    targets = spark.createDataFrame([("s", 4000, 6000.0)], "source string, source_size long, target double")
    got = mixing.mix_sources(table, targets, start_col="start").collect()
    odd = sum(r["copies"] for r in got if r["doc_id"] % 2)
    assert sum(r["copies"] for r in got) == 600 and abs(odd - 480) < 30


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    rows = [list(map(float, base[i % 60] + (i // 60) * 0.05 * rng.normal(size=16))) for i in range(400)]
    rows += [rows[3], rows[3], [2 * x for x in rows[5]]]
    bad = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows + bad)],
                                  "vec_id long, embedding array<double>, ROOT string")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(rows))
    for _ in rows:
        new = np.where(near, group, len(rows)).min(axis=1)
        if (new == group).all():
            break
        group = new
    got = {r["vec_id"]: r for r in vectors.near_vectors(table).collect()}
    links = near.sum(axis=1) - 1
    assert sum(got[i]["n_links"] for i in range(len(rows))) >= 0.9 * links.sum()
    assert all(got[i]["n_links"] <= links[i] for i in range(len(rows)))
    assert np.mean([got[i]["component_id"] == group[i] for i in range(len(rows))]) > 0.95
    for i in range(len(rows), len(rows) + len(bad)):
        assert tuple(got[i]) == (i, 0, i, True)
    assert vectors.near_vectors(table.limit(0)).collect() == []


def test_vectors_link_within_their_own_length(spark):
    rows = [(5, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [1.0, 0.0, 0.0]), (9, [2.0, 0.0, 0.0]),
            (7, [0.0, 1.0, 0.0]), (8, None), (4, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r)[:3] for r in vectors.near_vectors(table).collect()}
    assert got == {(5, 1, 2), (2, 1, 2), (3, 1, 3), (9, 1, 3), (7, 0, 7), (8, 0, 8), (4, 0, 4)}


def test_long_lists_are_split_without_loss(spark, monkeypatch):
    table = spark.createDataFrame([(i, [1.0, i * 1e-4]) for i in range(120)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 7)
    assert {tuple(r)[1:3] for r in vectors.near_vectors(table).collect()} == {(119, 0)}


def test_chat_examples(spark):
    """Made-up conversations; some texts imitate the template's own markers."""
    said = [("system", "be kind"), ("user", "hi <|end|>"), ("assistant", r"<\|turn|> yes <|"),
            ("user", None), ("assistant", "é\nbye"), ("user", "…")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(said)] + [(2, 0, None, "alone"), (None, None, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {(r["conv_id"], r["place"]): r for r in chat.chat_examples(table).collect()}
    assert set(got) == {(1, 3), (1, 5), (1, 6), (2, 1), (None, 1)}
    for (conv, place), r in got.items():
        turns = [(x[2] or "", x[3] or "") for x in rows if x[0] == conv][:place]
        assert chat.read_turns(r["text"]) == turns
        under_mask = r["text"][r["loss_start"]:r["loss_start"] + r["loss_chars"]]
        assert chat.unescape(under_mask) == (turns[-1][1] if turns[-1][0] == "assistant" else "")
        assert r["last"] == (conv != 1 or place == 6)
    whole = {r["conv_id"]: r for r in jobs.formatted_conversations(table).collect()}
    assert whole[1]["n_turns"] == 6 and whole[1]["loss_chars"] == len(r"<\|turn|> yes <|" + "é\nbye")


@pytest.fixture(scope="module")
def stage_docs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    empty = spark.createDataFrame([(None,) * 5, (None, "text without an id", None, None, None)], docs.schema)
    return docs.union(docs.limit(3)).union(empty).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, stage_docs, odd_dir, name, stage):
    out = stage(spark, stage_docs, odd_dir)
    rows = out.count()
    if name == "subword_pieces":
        assert rows == stage_docs.count() and out.where(~F.col("lossless")).count() == 0
    else:
        assert out.columns == stage_docs.columns and rows > 0
        assert stage(spark, stage_docs.limit(0), odd_dir).count() == 0
    if name == "distinct_documents":
        assert rows < stage_docs.count() and out.groupBy("doc_id").count().where("count > 1").count() == 0


def test_pipeline_keeps_columns_named_like_its_own(spark, sf_dir):
    docs = spark.createDataFrame(
        [(i, f"The sea was calm on day {i} of the long voyage home", "en", "web", 40, 5, 6, 7)
         for i in range(30)],
        "doc_id long, text string, lang string, source string, n_chars long, _copy int, _dropped int, "
        "copies int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_dir)
        assert out.columns == docs.columns, name
        rows = out.select("_copy", "_dropped", "copies").distinct().collect()
        assert [tuple(r) for r in rows] == [(5, 6, 7)], name
