"""Choosing documents that read like a target collection, by importance resampling.

Texts are described by how often their words (and runs of words) fall into a fixed number of
buckets, dealt by CRC-32. A document weighs more, the more of its buckets are commoner in the
target than in the corpus; random noise that depends only on its id then turns the highest
scores into a weighted sample without replacement.

Most of a text consists of few different words. These are found first, and every task gets
their checksums and those of frequent pairs ready-made. All other features are hashed where
they stand, and a longer run continues the checksum of the shorter one before it. Both ways
give the same bucket, so the choice of frequent features changes the speed and nothing else.

Defined cases: null and blank texts have no features and weigh 0; repeated rows count each
time; rows without an id are weighed but never drawn; an empty target or corpus is allowed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import save
from shoplens.llm.terms import terms
from shoplens.operators.ranking import rows_below

BUCKETS = 10_000
#: A feature is frequent if it makes up this part of all features; so there are at most as many.
FREQUENT = 50_000
#: Different features that a task counts before it hands them on.
COUNTED_AT_ONCE = 500_000


class _Words(dict):
    """Checksums of words: stored for frequent ones, computed for others."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Features:
    """The buckets of a text's runs of 1 to ``width`` words."""

    def __init__(self, frequent: Iterable[bytes], width: int, buckets: int) -> None:
        self.width, self.buckets = width, buckets
        self.words = _Words()
        self.pairs: dict[tuple[bytes, ...], int] = {}
        for feature in frequent:
            parts = tuple(feature.split(b" "))
            if len(parts) == 1:
                self.words[feature] = crc32(feature)
            else:
                self.pairs[parts] = crc32(feature)

    def of(self, words: list[bytes]) -> np.ndarray:
        """The bucket of every feature, repeats included."""
        sums = list(map(self.words.__getitem__, words))
        found = sums.copy()
        for width in range(2, self.width + 1):
            ends = words[width - 1 :]
            if width == 2:
                known = map(self.pairs.get, zip(words, ends, strict=False))
                sums = [crc32(b" " + end, start) if both is None else both for both, end, start in zip(known, ends, sums, strict=False)]
            else:
                sums = [crc32(b" " + end, start) for end, start in zip(ends, sums, strict=False)]
            found += sums
        return np.array(found, np.int64) % self.buckets


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    for batch in batches:
        for text in batch.column("text"):
            yield terms(text.as_py())


def frequent_features(texts: DataFrame, width: int = 1, size: int = FREQUENT) -> list[bytes]:
    """Words and pairs of words that each make up at least one ``size``-th of a table's ``text``.

    No more than ``size`` features can do so, however large the table. Features that a task sees
    once are left out before the shuffle: they are rare.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def seen() -> pa.RecordBatch:
            often = [(feature, n) for feature, n in counts.items() if n > 1]
            counts.clear()
            return pa.RecordBatch.from_pydict(
                {"feature": pa.array([f for f, _ in often], pa.binary()), "n": pa.array([n for _, n in often], pa.int64())}
            )

        for words in _texts(batches):
            counts.update(words)
            if width > 1:
                counts.update(map(b" ".join, zip(words, islice(words, 1, None), strict=False)))
            if len(counts) > COUNTED_AT_ONCE:
                yield seen()
        yield seen()

    totals = save(texts.mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n")), "features")
    seen = totals.agg(F.sum("n")).first()[0] or 0
    return [bytes(row.feature) for row in totals.where(F.col("n") * size >= seen).collect()]


def bucket_totals(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall into each bucket; one number per bucket and task is sent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for words in _texts(batches):
            np.add.at(totals, features.of(words), 1)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": totals[filled]})

    totals = np.zeros(features.buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-odds with which a bucket speaks for the target, one added to each count."""
    size = len(corpus)
    in_corpus, in_target = float(corpus.sum() + size), float(target.sum() + size)
    odds = [(t + 1.0) * in_corpus / ((s + 1.0) * in_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(odd)) for odd in odds], np.int64)


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    width: int = 1,
    buckets: int = BUCKETS,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_features, weight``, all whole numbers.

    Runs two passes over the texts first, which bring back at most ``FREQUENT`` features and one
    number for each bucket.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    wanted = target.select(F.col(target_text_col).cast("binary").alias("text"))
    features = Features(frequent_features(texts.select("text"), width), width, buckets)
    gains = bucket_gains(bucket_totals(texts.select("text"), features), bucket_totals(wanted, features))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                words = terms(text.as_py())
                places = features.of(words)
                found.append((len(words), len(places), int(gains[places].sum())))
            columns = zip(*found, strict=True) if found else [[]] * 3
            arrays = [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_features", "weight"])

    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def draw(weights: DataFrame, percent: int = 10, min_words: int = 20, seed: str = "2024") -> DataFrame:
    """``weights`` with the ``score`` of each document and, if it is drawn, its ``rank`` from 1.

    Of the documents with ``min_words`` words or more, ``percent`` per cent are drawn, highest
    score first and then smallest id. The same seed always gives the same noise.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = save(weights.withColumn("score", F.col("weight") + noise), "scores")
    fit = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    wanted = percent * scored.where(fit).count() // 100

    # The rank is the number of better scores plus the place among equal ones.
    better = rows_below(scored.where(fit).select((-F.col("score")).alias("lowest_first")), "lowest_first")
    better = better.select((-F.col("lowest_first")).alias("score"), "below")
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    rank = (F.col("below") + place).cast("long")
    ranked = scored.where(fit).join(better, "score").select(*scored.columns, F.when(rank <= wanted, rank).alias("rank"))
    return ranked.unionByName(scored.where(~fit).withColumn("rank", F.lit(None).cast("long")))
