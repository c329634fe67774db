"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A merge-type (BPE) model joins neighbouring pieces in order of their scores.
Here each candidate that comes up on the agenda is skipped with a given
probability, decided by a keyed hash of the place in the text, so that a word is
cut in many valid ways that all decode to it.  The same seed always gives the
same pieces.  A word's pieces follow from the skips made in it, so the agenda runs
once for each word and set of skips, and arrays do the rest for many words at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import repeat
from math import log1p
from operator import add
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from foldcraft.llm.text import mix, sliced

DROPOUT = 0.1
#: Bytes that a task keeps of words cut before, and words that it cuts at once.
CACHE_BYTES = 56 << 20
CHUNK_WORDS = 150_000
#: Texts that are in memory as Python strings at once.
ROWS = 512
#: Characters after which a text is cut, before a space that starts a word.
SLICE = 1 << 20
GAP = re.compile("(?<! ) ")
#: Longer words rarely come again, so their pieces are not kept.
LONG_WORD = 40
#: Rank of a pair that cannot merge.
_NEVER = 1 << 62
_LETTER = "[a-zA-ZÀ-ÖØ-öø-ɏ]"
_MARKS = ".,;:!?|*$%&#()\"'-"


class PieceModel:
    """Pieces of a merge-type SentencePiece model file, small enough to ship to tasks.

    Characters without a piece fall back to byte pieces.  The file is read
    where the object is made; tasks need no access to it.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or
                                        model.is_byte(i) or model.is_unused(i))]
        self.ids = {names[i].replace("▁", " "): i for i in plain}
        self.bytes = {int(names[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256 or any(" " in p.lstrip(" ") or "\n" in p for p in self.ids):
            raise ValueError("the model needs byte pieces, and pieces within one word")
        # No merge can cross from a letter to these marks, so words are cut there.
        marks = [re.escape(c) for c in _MARKS if not any(
            re.search(_LETTER + re.escape(c), p) for p in self.ids)]
        bare = f" *{_LETTER}+(?=[{''.join(marks)}])|" if marks else ""
        self.words = re.compile(bare + " *[^ \n]+| +|\n")
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.ranks = {names[i].replace("▁", " "): n for n, i in enumerate(order)}
        self.codes = {text: pack("i", i) for text, i in self.ids.items()}
        self.byte_codes = {value: pack("i", i) for value, i in self.bytes.items()}
        self.contents = [b""] * len(names)
        for text, i in self.ids.items():
            self.contents[i] = text.encode()
        for value, i in self.bytes.items():
            self.contents[i] = bytes([value])

    def encode_word(self, word: str, skips: Iterable[int] = ()) -> tuple[bytes, int]:
        """Piece ids of one word as 32-bit integers, and how many candidate merges came up.

        Candidates are numbered as they come up.  Those whose numbers ``skips``
        gives, in rising order, are passed over.
        """
        if len(word) <= LONG_WORD:
            return self._encode_short(word, skips)
        parts: list[str | None] = list(word)
        n, ranks = len(parts), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            rank = ranks.get(word[i:i + 2])
            if rank is not None:
                agenda.append((rank, i, 2))
        heapify(agenda)
        skips, came = iter(skips), 0
        skip = next(skips, -1)
        while agenda:
            rank, i, size = heappop(agenda)
            left, j = parts[i], after[i]
            if left is None or j >= n or len(left) + len(parts[j]) != size:
                continue
            came += 1
            if came - 1 == skip:
                skip = next(skips, -1)
                continue
            parts[i], parts[j] = left + parts[j], None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                rank = ranks.get(parts[i] + parts[k])
                if rank is not None:
                    heappush(agenda, (rank, i, size + len(parts[k])))
            h = before[i]
            if h >= 0:
                rank = ranks.get(parts[h] + parts[i])
                if rank is not None:
                    heappush(agenda, (rank, h, size + len(parts[h])))
        return self._ids(p for p in parts if p is not None), came

    def _encode_short(self, word: str, skips: Iterable[int]) -> tuple[bytes, int]:
        """As :meth:`encode_word`; a plain list is the faster agenda while it is short."""
        parts, rank_of = list(word), self.ranks.get
        agenda = list(map(rank_of, map(add, word, word[1:]), repeat(_NEVER)))
        came, skips = 0, iter(skips)
        skip = next(skips, -1)
        while agenda and (rank := min(agenda)) != _NEVER:
            i = agenda.index(rank)
            came += 1
            if came - 1 == skip:
                skip = next(skips, -1)
                agenda[i] = _NEVER
                continue
            del agenda[i]
            part = parts[i] = parts[i] + parts.pop(i + 1)
            if i:
                agenda[i - 1] = rank_of(parts[i - 1] + part, _NEVER)
            if i < len(agenda):
                agenda[i] = rank_of(part + parts[i + 1], _NEVER)
        return self._ids(parts), came

    def _ids(self, parts: Iterable[str]) -> bytes:
        """Piece ids of text parts; those without a piece become byte pieces."""
        parts, codes = list(parts), self.codes
        try:
            return b"".join(map(codes.__getitem__, parts))
        except KeyError:
            return b"".join([codes[p] if p in codes else
                             b"".join([self.byte_codes[b] for b in p.encode()]) for p in parts])

    def decode(self, ids: list[int]) -> str:
        """The text that a list of piece ids stands for."""
        return b"".join(map(self.contents.__getitem__, ids)).decode("utf-8", "replace")[1:]


class _Growing:
    """An array with room for more values at its end."""

    def __init__(self, kind: type):
        self.values, self.count = np.zeros(1 << 10, kind), 0

    def extend(self, new) -> None:
        end = self.count + len(new)
        if end > len(self.values):
            self.values = np.resize(self.values, end + end // 4)
        self.values[self.count:end] = new
        self.count = end


class _Cases:
    """Frequent words with the skips made in them, and their pieces.

    Cases of a word and its skips are numbered.  ``after[first[case] + skip]`` is the case
    with one skip more, or -1 if that has not come up yet.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.clear()

    def __reduce__(self):
        return _Cases, (self.model,)

    def clear(self):
        self.words: dict[str, int] = {}
        self.texts: list[str] = []
        self.came, self.first, self.start, self.size, self.after, self.pieces = (
            _Growing(np.int32) for _ in range(6))
        # The case with one skip less and that skip, or -1 and the place in texts.
        self.parent, self.last = _Growing(np.int32), _Growing(np.int32)

    def nbytes(self) -> int:
        """About how much memory all cases take."""
        return 200 * len(self.texts) + 24 * self.came.count + 4 * (self.after.count + self.pieces.count)

    def _name(self, case: int) -> tuple:
        """The word and the skips of a case."""
        skips = []
        while (parent := self.parent.values[case]) >= 0:
            skips.append(int(self.last.values[case]))
            case = parent
        return self.texts[self.last.values[case]], *reversed(skips)

    def _add(self, names: list[tuple], parents, last) -> range:
        """Run the agenda for new cases and return their numbers."""
        ids, size, came = _agendas(self.model, names)
        self.start.extend(self.pieces.count + np.cumsum(size) - size)
        self.first.extend(self.after.count + np.cumsum(came) - came)
        self.size.extend(size)
        self.came.extend(came)
        self.pieces.extend(ids)
        self.after.extend(np.full(came.sum(), -1))
        self.parent.extend(parents)
        self.last.extend(last)
        return range(self.came.count - len(names), self.came.count)

    def add_words(self, words: list[str]) -> range:
        """New words without skips."""
        places = range(len(self.texts), len(self.texts) + len(words))
        self.texts += words
        cases = self._add([(w,) for w in words], np.full(len(words), -1), places)
        self.words.update(zip(words, cases, strict=True))
        return cases

    def skip(self, cases: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Each case with one more skip."""
        places = self.first.values[cases] + skips
        missing = np.flatnonzero(self.after.values[places] < 0)
        if len(missing):
            new, at = np.unique(places[missing], return_index=True)
            at = missing[at]
            numbers = self._add([(*self._name(case), skip) for case, skip in zip(
                cases[at].tolist(), skips[at].tolist(), strict=True)], cases[at], skips[at])
            self.after.values[new] = numbers
        return self.after.values[places]


def _agendas(model: PieceModel, cases: list[tuple]) -> tuple[np.ndarray, ...]:
    """Piece ids of words with skips, one after the other, and for each how many pieces it has
    and how many candidates came up."""
    cut = [model.encode_word(word, skips) for word, *skips in cases]
    size = np.array([len(ids) // 4 for ids, _ in cut], np.int64)
    return (np.frombuffer(b"".join([ids for ids, _ in cut]), np.int32), size,
            np.array([came for _, came in cut], np.int64))


def _skips(places: np.ndarray, most: np.ndarray, scale: float):
    """Yield rounds of skips: which places have one more, and its number, below ``most``."""
    keys, draws = places.copy(), places
    skips, open_ = np.full(len(places), -1), np.arange(len(places))
    factor, shift = np.uint64(0xD6E8FEB86659FD93), np.uint64(32)
    while scale and len(open_):
        uniform = ((draws >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)
        skips[open_] += 1 + (np.log(uniform) * scale).astype(np.int64)
        open_ = open_[skips[open_] < most[open_]]
        yield open_, skips[open_]
        key = keys[open_]
        keys[open_] = key = (key ^ key >> shift) * factor + np.uint64(0x9E3779B97F4A7C15)
        draws = (key ^ key >> shift) * factor


def _cut_words(known: _Cases, words: list[str], places: np.ndarray, scale: float):
    """Piece ids of all words, one after the other, and how many each word has.

    Words that are neither known nor come twice here, and very long ones, are cut apart
    with their own skips and then forgotten.  A word of n characters has n - 1 candidates, and
    each merge brings up two more at most.
    """
    if known.nbytes() > CACHE_BYTES:
        known.clear()
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    which = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    cases = np.array([known.words.get(w, -1) for w in number], np.int64)
    length = np.array([len(w) for w in number], np.int64)
    new = np.flatnonzero((cases < 0) & (np.bincount(which) > 1) & (length <= LONG_WORD))
    names = list(number)
    cases[new] = known.add_words([names[i] for i in new.tolist()])
    cases = cases[which]

    often, seldom = np.flatnonzero(cases >= 0), np.flatnonzero(cases < 0)
    state = cases[often]
    most = known.came.values[state]
    for open_, skips in _skips(places[often], most, scale):
        state[open_] = known.skip(state[open_], skips)
        most[open_] = known.came.values[state[open_]]

    rounds = list(_skips(places[seldom], 3 * length[which[seldom]], scale))
    owner, skips = (np.concatenate([np.zeros(0, np.int64), *part])
                    for part in (zip(*rounds, strict=True) if rounds else ((), ())))
    skips = skips[np.argsort(owner, kind="stable")].tolist()
    ends = np.cumsum(np.bincount(owner, minlength=len(seldom))).tolist()
    ids, size_apart, _ = _agendas(known.model, [
        (words[i], *skips[a:b]) for i, a, b in zip(seldom.tolist(), [0, *ends[:-1]], ends, strict=True)]
        if len(seldom) else [])

    size, start = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    size[often], start[often] = known.size.values[state], known.start.values[state]
    size[seldom] = size_apart
    start[seldom] = known.pieces.count + np.cumsum(size_apart) - size_apart
    at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
    return np.r_[known.pieces.values[:known.pieces.count], ids][at], size


def _cut_texts(known: _Cases, texts: list[str | None], keys: np.ndarray, scale: float):
    """Piece ids of each text."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    words: list[str] = []
    parts: list[tuple[int, int, int]] = []          # text, its words before, words here

    def cut():
        owner, before, count = np.array(parts, np.int64).reshape(-1, 3).T
        ends = np.cumsum(count)
        position = np.arange(len(words)) + np.repeat(before - ends + count, count)
        places = mix(np.repeat(keys[owner], count), position.astype(np.uint64))
        ids, size = _cut_words(known, words, places, scale)
        ends = np.r_[0, np.cumsum(size)][ends]
        for text, part in zip(owner.tolist(), np.split(ids, ends[:-1]), strict=True):
            found[text].append(part)
        words.clear()
        parts.clear()

    for number, text in enumerate(texts):
        before = 0
        for part in sliced(" " + text, SLICE, GAP) if text else ():
            new = known.model.words.findall(part)
            words += new
            parts.append((number, before, len(new)))
            before += len(new)
            if len(words) >= CHUNK_WORDS:
                cut()
    if parts:
        cut()
    return [np.concatenate(ids) if ids else np.zeros(0, np.int32) for ids in found]


def encode_checked(text: Column, key: Column, model: PieceModel, dropout: float = DROPOUT,
                   seed: int = 0) -> Column:
    """As :func:`encode_pieces`, with a check: ``struct<pieces, lossless>``.

    ``lossless`` tells whether the pieces decode to the text; it is true for null.
    """
    if not 0 <= dropout < 1:
        raise ValueError("dropout must be at least 0 and below 1")
    # Candidates between two skips: the logarithm of a uniform number times this.
    scale = 1 / log1p(-dropout) if dropout else 0.0
    # A worker keeps a broadcast value from task to task, and so the words cut before.
    shared = SparkSession.active().sparkContext.broadcast(_Cases(model))

    @F.arrow_udf("struct<pieces: array<int>, lossless: boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        found, back = [], []
        for at in range(0, len(texts), ROWS):
            values = texts.slice(at, ROWS).to_pylist()
            cut = _cut_texts(shared.value, values, keys.slice(at, ROWS).to_numpy().view(np.uint64), scale)
            back += [text is None or model.decode(ids.tolist()) == text
                     for text, ids in zip(values, cut, strict=True)]
            found += cut
        offsets = np.r_[0, np.cumsum([len(ids) for ids in found])].astype(np.int32)
        pieces = pa.ListArray.from_arrays(
            pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *found])),
            mask=texts.is_null())
        return pa.StructArray.from_arrays([pieces, pa.array(back)], ["pieces", "lossless"])

    # Else Spark would encode a text again for each expression on its pieces.
    return encode.asNondeterministic()(text.cast("string"), F.xxhash64(key, F.lit(seed)))


def encode_pieces(text: Column, key: Column, model: PieceModel, dropout: float = DROPOUT,
                  seed: int = 0) -> Column:
    """Piece ids of each text, as ``array<int>``.

    Every candidate merge is skipped with probability ``dropout``, drawn anew for
    each place in each text from ``seed``, ``key`` (such as the document's id) and
    the word's position.  With ``dropout`` 0 the result is the model's own
    encoding.  A null text gives null and an empty one no pieces.  Texts are not
    normalised, so :func:`decode_pieces` returns them unchanged.
    """
    return encode_checked(text, key, model, dropout, seed)["pieces"]


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """The text that each list of piece ids stands for; null for null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([model.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
                         for ids in lists], pa.string())

    return decode(ids)
