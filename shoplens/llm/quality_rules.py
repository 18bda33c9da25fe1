"""Quality rules: short, self-repeating and badly compressing texts are rejected.

Prose compresses by a factor that grows slowly with its length. Text that repeats itself
compresses far better, and encoded or random characters compress worse. Each text is
compressed as a whole and in chunks of fixed size, so that junk within a long good text shows
too, and each factor is held against the limits for its length.

Defined cases: null and blank texts have no words and fail; rows without an id are judged like
others; repeated rows each get their answer. Texts are judged whole, however long they are.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
CHUNK_BYTES = 2048
#: Share of a text's chunks that may lie outside the limits.
MAX_BAD_CHUNKS = 1 / 3
#: From how many bytes on which compression factors are those of prose: (bytes, lowest, highest).
BANDS = ((0, 0.0, 3.0), (256, 1.1, 3.5), (1024, 1.4, 4.5), (8192, 1.5, 5.5), (65536, 1.5, 7.0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chunks", "n_bad_chunks")
FOUND = T.StructType(
    [T.StructField(name, T.LongType()) for name in COUNTS]
    + [T.StructField("ratio", T.DoubleType())]
    + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
)


def repeated_words(words: list[bytes], width: int = REPEAT_WIDTH) -> int:
    """How many words lie in a run of ``width`` words that the text holds at least twice.

    Words are numbered, then pairs of numbers, and so on up to whole runs, so equal numbers
    always mean equal words.
    """
    numbers: dict[bytes, int] = {}
    runs = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    if len(words) <= width or len(numbers) == len(words):
        return 0
    span = 1
    while span < width:
        step = min(span, width - span)
        runs = np.unique(runs[:-step] * len(words) + runs[step:], return_inverse=True)[1]
        span += step
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def within_band(size: int, ratio: float) -> bool:
    """Whether a text of ``size`` bytes that compresses by ``ratio`` can be prose."""
    low, high = next((low, high) for start, low, high in reversed(BANDS) if size >= start)
    return low <= ratio <= high


def judge_text(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The fields of ``FOUND`` for one text."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    ratio = len(data) / len(compressor.compress(data))
    cuts = range(0, len(data) + 1, CHUNK_BYTES)
    chunks = [CHUNK_BYTES / len(compressor.compress(data[start:end])) for start, end in pairwise(cuts)]
    bad = sum(not within_band(CHUNK_BYTES, chunk) for chunk in chunks)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(chunks),
        bad,
        ratio,
        failed,
        not failed and within_band(len(data), ratio) and bad <= MAX_BAD_CHUNKS * len(chunks),
    )


@F.pandas_udf(FOUND)
def _judged(texts: pd.Series) -> pd.DataFrame:
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    return pd.DataFrame([judge_text(text, compressor) for text in texts], columns=FOUND.names)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its measures, ``base_failed`` and ``kept``.

    ``word_chars`` are the characters in words, ``n_dup_lines`` the lines with a word that equal
    an earlier line, ``n_repeat_words`` the words in repeated runs of eight. ``base_failed``
    holds for texts of fewer than 20 words or with over 30 per cent of them in such runs.
    ``ratio`` is the compression factor of the whole text.
    """
    return docs.select(F.col(id_col).alias("doc_id"), _judged(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def drop_poor_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts are kept, with all their columns."""
    return docs.where(_judged(F.col(text_col))["kept"])
