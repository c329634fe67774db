"""Cutting documents into pieces and packing these into sequences."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldcraft.llm import jobs, packing
from foldcraft.llm.text import sliced

FOLDER = os.environ["TOKENIZER_DIR"]


def gapless(rows, capacity):
    """Whether pieces, as (sequence, offset, length), fill their sequences from 0 on."""
    ends = {}
    for sequence, offset, length in sorted(rows):
        if offset != ends.get(sequence, 0):
            return False
        ends[sequence] = offset + length
    return max(ends.values()) <= capacity


def first_fit(lengths, capacity=2048):
    """Sequences that pieces need, longest first, each in the first one with room."""
    room = []
    for length in sorted(lengths, reverse=True):
        place = next((i for i, r in enumerate(room) if r >= length), None)
        if place is None:
            place = len(room)
            room.append(capacity)
        room[place] -= length
    return len(room)


@pytest.mark.parametrize("short_share", [1 / 8, 1 / 3])
def test_plan_is_valid_and_tight(monkeypatch, short_share):
    monkeypatch.setattr(packing, "SHORT_SHARE", short_share)
    rng = np.random.default_rng(5)
    for low, high, count in ((1, 200, 3000), (60, 201, 2000), (90, 110, 500), (200, 201, 7), (1, 2, 9)):
        counts = np.bincount(rng.integers(low, high, count), minlength=201)
        plan = packing.PackingPlan(counts, 200, groups=20)
        length = np.repeat(np.arange(201), counts)
        rank = np.concatenate([np.arange(n) for n in counts])
        sequence, offset = plan.places(length, rank)
        assert gapless(zip(sequence.tolist(), offset.tolist(), length.tolist(), strict=True), 200)
        assert len(set(sequence.tolist())) == plan.sequences
        over_half = int(counts[101:].sum())
        best = max(-(-int(length.sum()) // 200), over_half)
        assert plan.sequences <= best * 1.1 + 1


def test_linear_program_finds_known_best_configurations():
    # Of 100: 50 + 50, and 60 + 40; one of each size alone would need 200 sequences.
    columns, uses = packing.best_configurations(
        np.array([60, 50, 40]), np.array([50.0, 100.0, 50.0]), 100)
    assert abs(uses.sum() - 100) < 1e-6
    assert np.allclose(columns @ uses, [50, 100, 50])


def test_query_matches_the_tokenizer(spark, tmp_path):
    rnd = random.Random(2)
    words = ["sea", " shell", "été", "数据", "\n\n", "  ", "it's", "12", "!?", "<|endoftext|>", "\t"]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.choice([0, 3, 400, 1500, 9000])))
             for _ in range(60)] + [None, "", "", "a" * 5000]
    rows = [(i % 62, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, OFFSET string").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = jobs.packed_documents(spark, str(tmp_path)).collect()
    assert gapless([(r["sequence_id"], r["offset"], r["length"]) for r in got], 2048)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = []
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
            want.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    assert len({r["sequence_id"] for r in got}) <= first_fit(r["length"] for r in got) + 1


def test_slices_change_nothing():
    encoding = packing.byte_encoding(os.path.join(FOLDER, jobs.BYTE_RANKS))
    rnd = random.Random(4)
    text = "".join(rnd.choice(["ab", " ", "  ", "\n", "7", "é", "'s", "."]) for _ in range(3000))
    parts = list(sliced(text, 10, packing.GAP))
    assert len(parts) > 50 and "".join(parts) == text
    assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_sequences_hold_their_documents(spark):
    encoding = packing.byte_encoding(os.path.join(FOLDER, jobs.BYTE_RANKS))
    texts = ["one two three", "four", "five six " * 40, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack_pieces(packing.cut_documents(docs, encoding, capacity=32), capacity=32)
    sequences = packing.joined_sequences(packed).collect()
    assert all(len(r["ids"]) == 4 * r["length"] <= 128 for r in sequences)
    found = [encoding.decode(np.frombuffer(r["ids"], "<u4").tolist()) for r in sequences]
    assert any("one two three!" in t for t in found)    # id 0 stands for "!"


def test_odd_lengths_and_empty_tables(spark):
    table = spark.createDataFrame([(None, 1), (0, 2), (9, 3), (8, 4), (3, 5), (3, 5)],
                                  "length long, sequence_id int")
    got = packing.pack_pieces(table, capacity=8)
    assert got.where("sequence_id is null").count() == 3 and got.count() == 6
    assert packing.pack_pieces(table.where(F.lit(False))).count() == 0
