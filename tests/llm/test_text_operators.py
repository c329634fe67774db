"""Text operators against brute-force versions, on small rows with odd ones among them."""


import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from foldcraft.llm import context_tree, language, lines, passages, pieces, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, TAG string"


def rows_of(texts, start=0):
    return [(start + i, t, None, None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: shared lines and passages, copies, near copies, and odd rows."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    passage = [rnd.choice(words) for _ in range(70)]
    shared = "This line stands in a great many documents of the set."
    texts = []
    for i in range(40):
        body = [rnd.choice(words) for _ in range(rnd.randint(1, 150))]
        if i % 3 == 0:
            body[len(body) // 2:len(body) // 2] = passage[rnd.randint(0, 15):]
        text = " ".join(body)
        if i % 4 == 0:
            text += f"\n \t{shared.upper() if i % 8 else shared}  \n{shared}\nend"
        texts.append(text)
    texts += [texts[3], texts[3] + " tail", None, "", "\n", "a " * 300, "a " * 310, "é ü 你好"]
    return rows_of(texts) + [(None, texts[0], None, None, "x"), (7, texts[7], None, None, "x")]


def test_shared_lines(spark, docs):
    holders = defaultdict(set)
    smallest = -(1 << 63)

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    for doc, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(smallest if doc is None else doc)
    want = Counter()
    for doc, text, *_ in docs:
        kept = [x for x in (text or "").split("\n") if not (
            len(key(x)) >= 40 and len(holders[key(x)]) >= 5
            and max(holders[key(x)]) != (smallest if doc is None else doc))]
        want[doc, None if text is None else "\n".join(kept)] += 1
    for tasks in (1, 7):
        table = spark.createDataFrame(docs, SCHEMA).repartition(tasks)
        got = lines.drop_shared_lines(table).select("doc_id", "text").collect()
        assert Counter(map(tuple, got)) == want


def test_line_stream_across_ranges_and_batches():
    """One line in 30 documents, cut into ranges and batches at every place."""
    import numpy as np
    import pyarrow as pa

    doc = np.repeat(np.arange(30, 0, -1), 2)
    names = ["hi", "lo", "doc", "version", "place"]
    keys = np.r_[np.full(4, -5), np.full(60, 1), np.full(3, 2)]
    table = [keys, keys, np.r_[[9, 8, 7, 6], doc, [3, 2, 1]], np.zeros(67, np.int64),
             np.arange(67, dtype=np.int32)]
    for cut in range(4, 65, 2):
        found, totals = [], defaultdict(lambda: [0, -1])
        for low, high in ((0, cut), (cut, 67)):
            batches = [pa.RecordBatch.from_arrays([pa.array(c[i:min(i + 3, high)]) for c in table], names)
                       for i in range(low, high, 3)]
            for out in lines._first_passes(5)(iter(batches)):
                found += out.to_pylist()
        for r in found:
            if r["kind"] == lines.TOTAL:
                totals[r["hi"]][0] += r["place"]
                totals[r["hi"]][1] = max(totals[r["hi"]][1], r["doc"])
        gone = {r["place"] for r in found if r["kind"] == lines.DROP or (
            r["kind"] == lines.OPEN and totals[r["hi"]][0] >= 5 and totals[r["hi"]][1] != r["doc"])}
        assert gone == set(range(6, 64)), cut


def test_repeated_passages(spark, docs):
    smallest = -(1 << 63)
    first = {}
    for doc, text, *_ in docs:
        words = (text or "").encode().split()
        for i in range(len(words) - 49):
            run = tuple(words[i:i + 50])
            first[run] = min(first.get(run, 1 << 62), smallest if doc is None else doc)
    want = Counter()
    for doc, text, *_ in docs:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < (smallest if doc is None else doc):
                gone.update(range(i, i + 50))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        want[doc, len(words), len(gone), kept] += 1
    for tasks in (1, 7):
        got = passages.drop_repeated_passages(spark.createDataFrame(docs, SCHEMA).repartition(tasks))
        assert Counter(map(tuple, got.collect())) == want


def test_frequent_words_draw_no_fixed_share_of_windows():
    """Every window holds the same word many times, among others that are drawn at random."""
    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 62, 200_000).astype(np.uint64)
    for word in range(1, 30):       # some of these would be the least symbol by far
        words[rng.integers(0, len(words), 8000)] = word
    symbols = passages.window_symbols(words)
    assert np.unique(symbols, return_counts=True)[1].max() < 0.002 * len(symbols)


def test_simhash_components(spark, docs):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        found = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))

    prints = [(d, fingerprint(t)) for d, t, *_ in docs]
    group = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            group[i] = min(group[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 2)
    names = {g: min((prints[i][0] for i in range(len(prints))
                     if group[i] == g and prints[i][0] is not None), default=None) for g in set(group)}
    want = Counter((d, f"{f:016x}", names[group[i]]) for i, (d, f) in enumerate(prints))
    table = spark.createDataFrame(docs, SCHEMA)
    assert Counter(map(tuple, simhash.near_duplicates(table).collect())) == want
    left = simhash.drop_near_duplicates(table)
    assert left.columns == table.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(names.values())


def test_pieces_round_trip(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, own = pieces.PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    odd = rows_of(["two  spaces\n\n ▁ end ", "x" * 5000, "don't (stop)...", "tab\tﬁ ½ 🎉"], 100)
    table = spark.createDataFrame(docs + odd, SCHEMA)
    seen = []
    for dropout, seed in ((0.0, 0), (0.3, 1), (0.3, 1), (0.3, 2)):
        ids = pieces.encode_pieces(F.col("text"), F.col("doc_id"), model, dropout, seed)
        coded = table.select("text", ids.alias("ids"))
        got = coded.select("text", "ids", pieces.decode_pieces(F.col("ids"), model).alias("back"))
        got = got.collect()
        assert all(r["text"] == r["back"] for r in got)
        if not dropout:
            assert all(r["ids"] == own.encode(r["text"]) for r in got if r["text"] and "▁" not in r["text"])
        seen.append([r["ids"] for r in got])
    assert seen[1] == seen[2] and seen[1] != seen[3] and seen[1] != seen[0]


def test_dropout_is_drawn_for_every_place(spark):
    """One word, many times in a text, is cut in many ways, and otherwise in the next text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.PieceModel(path)
    table = spark.createDataFrame(rows_of([" ".join(["internationally"] * 400)] * 2), SCHEMA)
    ids = pieces.encode_pieces(F.col("text"), F.col("doc_id"), model, 0.1)
    found = []
    for (coded,) in table.select(ids).collect():
        starts = [i for i, x in enumerate(coded) if model.contents[x].startswith(b" ")]
        found.append([tuple(coded[a:b]) for a, b in zip(starts, [*starts[1:], len(coded)])])
    assert found[0] != found[1]
    assert all(len(set(cuts)) > 10 for cuts in found)
    # Words that meet no skip keep the model's own cut.
    own, candidates = model.encode_word(" internationally")
    share = sum(cuts.count(tuple(memoryview(own).cast("i"))) for cuts in found) / 800
    assert share > 0.9 ** candidates - 0.08
    # Short and long words follow the same agenda.
    text = " internationally" * 4
    assert model.encode_word(text)[0] == own * 4


def test_languages(spark):
    """Made-up languages of different syllables; held-out texts must be told apart."""
    rnd = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["esh", "urn", "olv"]}
    rows = [(i, " ".join("".join(rnd.choices(syllables[x], k=3)) for _ in range(30)), x, None, "")
            for i in range(40) for x in ("aa" if i % 2 else "bb",)]
    table = spark.createDataFrame(rows, SCHEMA)
    profiles = language.learn_profiles(table.where("doc_id < 20"))
    odd = spark.createDataFrame(rows_of([None, "", "12 34 !"], 100), SCHEMA)
    found = language.detect_language(F.col("text"), profiles)
    for r in table.union(odd).select("doc_id", "lang", found.alias("f")).collect():
        assert r["f"]["lang"] == (r["lang"] or "und") and 0 <= r["f"]["score"] <= 1
    assert language.learn_profiles(table.limit(0)) == {}


def test_text_counts():
    text = b"a b c d e f\na b c d e g\n\n\n x$ \n x$ \n" + "é# 你".encode()
    words = text.split()
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)}
    assert quality.text_counts(text) == (16, 19, 3, 1, len(covered))
    assert quality.text_counts(b"") == (0, 0, 0, 0, 0)


def test_quality_separates_labels(spark):
    rnd = random.Random(2)
    good = [" ".join(rnd.choices(["river", "stone", "green", "hills"], k=20)) for _ in range(40)]
    bad = [t.replace(" ", "$$ ") for t in good]
    table = spark.createDataFrame(rows_of(good + bad), SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80) if i % 2], "doc_id long, quality int")
    model = quality.learn_quality(table, labels)
    score = quality.quality_score(F.col("text"), model.ratios)
    assert all((r["s"] >= model.threshold) == (r["doc_id"] < 40)
               for r in table.select("doc_id", score.alias("s")).collect())


def test_likelihoods_form_a_distribution_and_match_the_baseline(spark, docs):
    table = spark.createDataFrame(docs, SCHEMA)
    got = context_tree.score_texts(table, F.col("doc_id") % 5 == 2, block_bytes=2000).collect()
    assert len(got) == len(docs)
    train = [(t or "").encode().lower().split() for d, t, *_ in docs if d is None or d % 5 != 2]
    counts = Counter(w for t in train for w in t)
    total, size = sum(counts.values()) + len(train), len(counts) + 1
    want = Counter()
    for d, t, *_ in docs:
        words = (t or "").encode().lower().split()
        base = sum(math.log10((c + 1) / (total + size + 1))
                   for c in [*(counts[w] for w in words), len(train)])
        want[d, len(words) + 1, 1 + sum(counts[w] > 0 for w in words), total, round(base, 6)] += 1
    assert want == Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"],
                            round(r["base_score"], 6)) for r in got)
    assert all(r["score"] < 0 for r in got)
    # The 256 bytes that may follow one context share a probability of 1.
    run = int(next(context_tree.byte_runs(b"w1 w2"))[3]) & ~0xFF
    keys = spark.createDataFrame([(run | x, x % 3) for x in range(256)], "key long, n long")
    assert abs(sum(10 ** r["value"] for r in context_tree.byte_model(keys).collect()) - 1) < 1e-9


@pytest.mark.parametrize("apply", [
    lines.drop_shared_lines, passages.drop_repeated_passages, simhash.near_duplicates,
    simhash.drop_near_duplicates, lambda t: context_tree.score_texts(t, F.lit(False))])
def test_empty_tables(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).collect() == []


