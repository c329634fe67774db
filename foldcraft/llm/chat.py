"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it as
context, then its reply, the only part that is trained on.  Turns read
``<|turn|>role<|says|>text<|end|>``.  Where a role or text itself holds ``<|``,
a backslash goes between the two characters (one more if some are there), so
that no text can pass for a marker and all of them can be read back.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.text import named

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
TRAINED_ROLE = "assistant"
BATCH_CHARS = 1 << 24
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(example: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted example."""
    return [(unescape(r), unescape(t)) for r, t in _TURN.findall(example)]


def _expand(batches):
    """Task function over turns sorted by conversation: one example at a time."""
    fields = ["conv", "place", "text", "loss_start", "loss_chars", "last"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
    rows, size = [], 0
    conv, so_far, chars, place, held = object(), [], 0, 0, None

    def ended():
        """The conversation's last example: the one held back, or what no reply follows."""
        if so_far and (held is None or held[1] != place):
            return ([held] if held else []) + [(conv, place, "".join(so_far), chars, 0, True)]
        return [(*held[:5], True)] if held else []

    for batch in batches:
        for c, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv", "role", "text")),
                                 strict=True):
            if c != conv:
                rows += ended()
                conv, so_far, chars, place, held = c, [], 0, 0, None
            head, said = f"{TURN}{escape(role or '')}{SAYS}", escape(text or "")
            so_far.append(f"{head}{said}{END}")
            place += 1
            if role == TRAINED_ROLE:
                if held:
                    rows.append(held)
                    size += len(held[2])
                so_far = ["".join(so_far)]
                held = (conv, place, so_far[0], chars + len(head), len(said), False)
            chars += len(head) + len(said) + len(END)
            if size > BATCH_CHARS:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), types)], fields)
                rows, size = [], 0
    rows += ended()
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), types)], fields)


def chat_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One training example for each assistant turn.

    Returns ``conv_id``, ``place`` (turns in the example), ``text``,
    ``loss_start`` and ``loss_chars`` (the reply's place in ``text``, in code
    points) and ``last`` (the conversation's longest example).  Turns after the
    last reply, or all turns of a conversation without one, form a last example
    with nothing to train on, so that no turn is lost.

    Turns are taken in order of ``turn_col``, null first, then role and text;
    repeated rows stay.  Null roles and texts count as empty.  Rows with a null
    conversation are one conversation.  A task holds one conversation's text so
    far, not its rows.  An empty table gives an empty result.
    """
    rows = turns.select(named(conv_col).cast("long").alias("conv"), named(turn_col).alias("turn"),
                        named(role_col).alias("role"), named(text_col).alias("text"))
    return (rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
            .drop("turn")
            .mapInArrow(_expand, "conv long, place long, text string, loss_start long, "
                                 "loss_chars long, last boolean")
            .withColumnRenamed("conv", "conv_id"))


def _digest(examples: pa.Array) -> pa.Array:
    counts, digests = [], []
    for example in examples.to_pylist():
        found = read_turns(example) if example is not None else []
        counts.append(len(found))
        digests.append(hashlib.sha256("".join(
            f"{role}\n{text}\n" for role, text in found).encode()).hexdigest())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.string())],
                                      ["n_turns", "sha256"])


def turns_digest(example: Column) -> Column:
    """Number of turns in an example, and a digest of their roles and texts."""
    return F.arrow_udf(_digest, "n_turns long, sha256 string")(example)


def trained_text(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The part of an example under the loss mask, without escapes."""
    return F.regexp_replace(F.substring(text, loss_start + 1, loss_chars), r"<\\(\\*)\|", "<$1|")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from their text."""
    read = examples.select(
        "conv_id", F.length("text").cast("long").alias("chars"), "last",
        turns_digest(F.when(F.col("last"), F.col("text"))).alias("turns"),
        F.struct("place", trained_text(F.col("text"), F.col("loss_start").cast("int"),
                                       F.col("loss_chars").cast("int")).alias("text")).alias("loss"))
    whole = F.when(F.col("last"), F.col("turns"))
    joined = F.array_join(F.transform(F.array_sort("losses"), lambda x: x["text"]), "")
    return (read.groupBy("conv_id").agg(
        F.max(whole).alias("turns"), F.collect_list("loss").alias("losses"),
        F.sum("chars").alias("formatted_chars"))
        .withColumn("loss", joined)
        .select("conv_id", F.col("turns.n_turns").alias("n_turns"),
                F.col("turns.sha256").alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"),
                F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
