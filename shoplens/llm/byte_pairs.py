"""Byte-pair encoding with a ranked vocabulary, and decoding, as tiktoken does them.

Texts are first cut where the usual split pattern of such vocabularies would cut them:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No pattern is run, though. Each character has a class, and each class is a function from the
state before it to the state after it. Such functions can be composed in any grouping, so that
the states inside all stretches of a text are found side by side. The pieces between cuts
are merged pair by pair, once for each different piece that a worker meets.

Defined cases: null texts count as empty and have no tokens; repeated rows get equal rows.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters cut at a time, and in a row when a worker composes their functions.
BATCH_CHARACTERS = 1 << 20
STRETCH = 64
#: Different pieces whose tokens a Python worker remembers.
KNOWN_PIECES = 300_000
#: Bytes up to which a piece is merged by looking through all its pairs.
SHORT_PIECE = 64

# Classes of characters. WAITING is a space that belongs to the word after it, LAST another
# white space before a word, BREAK the gap between two texts. SHORT and LONG are apostrophes
# that begin an ending of one or two letters.
LETTER, NUMBER, OTHER, SPACE, WAITING, LAST, SHORT, LONG, BREAK = range(9)
# States: what the piece consists of so far. ONE_MORE and TWO_MORE are letters still to come.
FRESH, LETTERS, NUMBERS, OTHERS, SPACES, JOINING, ONE_MORE, TWO_MORE = range(8)

WHITE_SPACE = (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
SHORT_ENDINGS = "stmd"
LONG_ENDINGS = ("re", "ve", "ll")


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece begins here, for each class and state."""
    after = np.zeros((9, 8), np.uint8)
    begins = np.ones((9, 8), bool)
    for kind, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (SPACE, SPACES)):
        after[kind] = run
        begins[kind, run] = False
        if kind != SPACE:
            begins[kind, JOINING] = False
    after[LETTER, [ONE_MORE, TWO_MORE]] = FRESH, ONE_MORE
    begins[LETTER, [ONE_MORE, TWO_MORE]] = False
    after[WAITING], after[LAST], after[BREAK] = JOINING, FRESH, FRESH
    for kind, rest in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        after[kind] = rest
        after[kind, [OTHERS, JOINING]] = OTHERS
        begins[kind, [OTHERS, JOINING]] = False
    return after, begins


_AFTER, _BEGINS = _automaton()


@cache
def _character_classes() -> np.ndarray:
    classes = np.full(0x110000 + 1, OTHER, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for code in range(0x110000):
        classes[code] = kinds.get(unicodedata.category(chr(code))[0], OTHER)
    classes[list(WHITE_SPACE)] = SPACE
    classes[-1] = BREAK
    return classes


def _classes(codes: np.ndarray) -> np.ndarray:
    """The class of each character, seen with the two that follow it."""
    classes = _character_classes()[codes]
    blank = (classes == SPACE) | (classes == BREAK)
    before_word = (classes[:-1] == SPACE) & ~blank[1:]
    classes[:-1][before_word] = np.where(codes[:-1][before_word] == 32, WAITING, LAST)
    marks = np.flatnonzero(codes[:-2] == ord("'"))
    one, two = codes[marks + 1], codes[marks + 2]
    classes[marks[np.isin(one, [ord(c) for c in SHORT_ENDINGS])]] = SHORT
    for a, b in LONG_ENDINGS:
        classes[marks[(one == ord(a)) & (two == ord(b))]] = LONG
    return classes


def _cuts(classes: np.ndarray) -> np.ndarray:
    """Where pieces begin, from the composed functions of all stretches of characters."""
    rows = -(-len(classes) // STRETCH)
    table = np.full((rows, STRETCH), BREAK, np.uint8)
    table.reshape(-1)[: len(classes)] = classes
    columns = np.ascontiguousarray(table.T)
    through = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for kinds in columns:
        through = _AFTER[kinds[:, None], through]
    # A scan over the stretches: after each round, functions span twice as many of them.
    step = 1
    while step < rows:
        through[step:] = np.take_along_axis(through[step:], through[:-step], axis=1)
        step *= 2
    state = np.concatenate([[np.uint8(FRESH)], through[:-1, FRESH]])
    begins = np.empty((STRETCH, rows), bool)
    for place, kinds in enumerate(columns):
        begins[place] = _BEGINS[kinds, state]
        state = _AFTER[kinds, state]
    return np.flatnonzero(begins.T.reshape(-1)[: len(classes)])


def split_texts(texts: list[str]) -> list[list[str]]:
    """The pieces of each text, all texts cut at once."""
    codes = np.full(sum(map(len, texts)) + len(texts) + 2, 0x110000, np.uint32)
    start = 0
    for text in texts:
        codes[start : start + len(text)] = np.frombuffer(text.encode("utf-32-le"), "<u4")
        start += len(text) + 1
    cuts = _cuts(_classes(codes))
    pieces, start = [], 0
    places = np.searchsorted(cuts, np.cumsum([len(text) + 1 for text in texts]) - 1)
    first = 0
    for text, end in zip(texts, places.tolist(), strict=True):
        own = (cuts[first : end + 1] - start).tolist()
        pieces.append([text[a:b] for a, b in zip(own, own[1:], strict=False)])
        first, start = end + 1, start + len(text) + 1
    return pieces


class BytePairs:
    """A ranked vocabulary, with the pieces of text that it has already merged."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._known: dict[str, bytes] = {}
        self._run = ""
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths

    def begin(self, run: str) -> None:
        """Forget the pieces of any other run."""
        if run != self._run:
            self._known.clear()
            self._run = run

    def merge(self, piece: bytes) -> list[int]:
        """Join neighbouring parts, those of the lowest rank first, until none is known."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        return self._merge_short(piece) if len(piece) <= SHORT_PIECE else self._merge_long(piece)

    def _merge_short(self, piece: bytes) -> list[int]:
        """All pairs looked through for each join, which is fastest where there are few."""
        rank, never = self._ranks.get, len(self.lengths)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(a + b, never) for a, b in pairwise(parts)]
        while pairs and (lowest := min(pairs)) < never:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], never)
        return [self._ranks[part] for part in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """Pairs kept in a heap, so that time hardly grows faster than the piece."""
        ends = list(range(1, len(piece) + 1))  # where the part that begins here ends; 0: joined away
        before = list(range(-1, len(piece) - 1))
        waiting: list[tuple[int, int, int]] = []

        def offer(first: int) -> None:
            second = ends[first]
            if second < len(piece) and (rank := self._ranks.get(piece[first : ends[second]])) is not None:
                heapq.heappush(waiting, (rank, first, ends[second]))

        for first in range(len(piece) - 1):
            offer(first)
        while waiting:
            _, first, end = heapq.heappop(waiting)
            second = ends[first]
            if not second or second >= len(piece) or ends[second] != end:
                continue
            ends[first], ends[second] = end, 0
            if end < len(piece):
                before[end] = first
            offer(first)
            if before[first] >= 0:
                offer(before[first])
        return [self._ranks[piece[first:end]] for first, end in enumerate(ends) if end]

    def encode(self, pieces: list[str]) -> np.ndarray:
        """The tokens of a text that is given in pieces."""
        known = self._known
        if len(known) > KNOWN_PIECES:
            known.clear()
        found = [known.get(piece) for piece in pieces]
        if None in found:
            for place, piece in enumerate(pieces):
                if found[place] is None:
                    if piece not in known:
                        known[piece] = array("i", self.merge(piece.encode())).tobytes()
                    found[place] = known[piece]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of a text from its tokens and the place at which each begins."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        size = int(offsets[-1] + lengths[-1])
        return self._bytes[np.repeat(self._starts[ids] - offsets, lengths) + np.arange(size)].tobytes()


_VOCABULARIES: dict[int, BytePairs] = {}


def _vocabulary(definition: bytes) -> BytePairs:
    """The Python worker's own vocabulary, kept from task to task."""
    key = zlib.crc32(definition)
    if key not in _VOCABULARIES:
        _VOCABULARIES.clear()
        lines = map(bytes.split, definition.splitlines())
        _VOCABULARIES[key] = BytePairs({base64.b64decode(token): int(rank) for token, rank in lines})
    return _VOCABULARIES[key]


def _batches(texts: pd.Series) -> Iterator[slice]:
    """Rows in a row that hold about BATCH_CHARACTERS together."""
    start = size = 0
    for row, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_CHARACTERS:
            yield slice(start, row + 1)
            start, size = row + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_texts(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """One row per document: ``doc_id, ids, offsets``, the latter in bytes of UTF-8.

    With ``decode``, the tokens are also decoded again, to ``decoded`` bytes, by the worker
    that encoded them, so that a check of the round trip needs no second set of workers.
    """
    with open(ranks_file, "rb") as file:
        definition = file.read()
    run = uuid.uuid4().hex

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(definition)
        vocabulary.begin(run)
        for batch in batches:
            for rows in _batches(batch["text"]):
                ids = [vocabulary.encode(pieces) for pieces in split_texts(batch["text"].iloc[rows].tolist())]
                lengths = [vocabulary.lengths[x] for x in ids]
                offsets = [(np.cumsum(n) - n).astype(np.int32) for n in lengths]
                found = {"doc_id": batch["doc_id"].iloc[rows].array, "ids": ids, "offsets": offsets}
                if decode:
                    found["decoded"] = [vocabulary.decode(a, b) for a, b in zip(ids, offsets, strict=True)]
                yield pd.DataFrame(found)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = "doc_id long, ids array<int>, offsets array<int>" + (", decoded binary" if decode else "")
    return texts.mapInPandas(encode, schema)


def decode_texts(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows of ``encoded`` with the ``decoded`` bytes of each document."""
    with open(ranks_file, "rb") as file:
        definition = file.read()

    @F.pandas_udf("binary")
    def decode(ids: pd.Series, offsets: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(definition)
        return pd.Series([vocabulary.decode(a, b) for a, b in zip(ids, offsets, strict=True)], dtype=object)

    return encoded.withColumn("decoded", decode("ids", "offsets"))
