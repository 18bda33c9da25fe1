"""How much of each document to take, so that a corpus has the wanted share of each domain.

Domains are what a table of labels tells apart, and most documents have no label. A classifier
that learned from the labelled ones gives each document a probability for every domain, and the
document counts for all domains in these parts.

Rates are then found for which the expected tokens of each domain come closest to their
targets, by least squares: each round adds up the domains over all documents, moves every rate
against the gradient and projects it back into its bounds. A rate depends only on the sum of
all moves so far and the document's own probabilities, so that nothing is kept between rounds
but one number for each domain.

Defined cases: null and empty texts have no tokens, equal probabilities and the highest rate,
as they change no total. Rows without an id have a rate like any other, but ``mix`` takes them
once. Repeated rows count each time. Without any labelled document there is nothing to mix by, and
every document has the highest rate.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import softmax
from shoplens.llm.storage import save
from shoplens.llm.words import word_hashes

#: Labelled documents learned from, at most.
TRAINING_DOCUMENTS = 10_000
#: Rounds end once every domain is this close to its target, as a share of all tokens.
CLOSE = 0.0005
#: They also end when a round closes less than this share of the gap that is left.
PROGRESS = 0.01

_LOG = logging.getLogger(__name__)


def _byte_shares(texts: pd.Series) -> np.ndarray:
    """How often each byte occurs in each whole text, as roots of shares."""
    counts = [np.bincount(np.frombuffer((text or "").encode(), np.uint8), minlength=256) for text in texts]
    counts = np.array(counts, np.float64).reshape(-1, 256)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


@dataclass(frozen=True)
class DomainModel:
    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, texts: pd.Series) -> np.ndarray:
        if not self.domains:
            return np.zeros((len(texts), 0))
        return softmax.probabilities(10 * _byte_shares(texts), self.weights)


def learn_domains(
    docs: DataFrame,
    labels: DataFrame,
    domain_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    training_documents: int = TRAINING_DOCUMENTS,
) -> DomainModel:
    """Learn to tell apart the values of ``domain_col``, from a bounded sample of the labels."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(domain_col).cast("string").alias("domain"))
    known = known.dropna().dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = _byte_shares(batch["text"]).astype(np.float32)
            yield pd.DataFrame({"domain": batch["domain"], "shares": [row.tobytes() for row in shares]})

    sample = texts.where("text IS NOT NULL").join(F.broadcast(known), "doc_id").select("text", "domain")
    rows = sample.mapInPandas(describe, "domain string, shares binary").collect()
    domains = tuple(sorted({row.domain for row in rows}))
    if not domains:
        return DomainModel((), np.zeros((257, 0)))
    shares = np.stack([np.frombuffer(row.shares, np.float32) for row in rows])
    classes = np.searchsorted(domains, [row.domain for row in rows])
    return DomainModel(domains, softmax.fit(10 * shares, classes, len(domains)))


def _memberships(docs: DataFrame, model: DomainModel, id_col: str, text_col: str) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = np.array([len(words) for words in word_hashes(batch["text"])], np.int64)
            chances = model.posteriors(batch["text"])
            chances[tokens == 0] = 1 / max(1, len(model.domains))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": tokens, "posteriors": [*chances]})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(describe, "doc_id long, n_tokens long, posteriors array<double>")


def _rate(moves: np.ndarray, highest: float) -> Column:
    """A document's rate: it begins at the highest, and stays within its bounds."""
    moved = F.lit(float(highest))
    for place, move in enumerate(moves):
        moved = moved + F.col("posteriors")[place] * float(move)
    return F.when(F.col("n_tokens") == 0, float(highest)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(float(highest)), moved)))


def _moves(memberships: DataFrame, targets: np.ndarray, highest: float) -> np.ndarray:
    """The sum of all gradient steps, one number for each domain."""
    moves = np.zeros(len(targets))
    parts = [F.col("n_tokens") * F.col("posteriors")[place] for place in range(len(targets))]
    squares = [part * F.col("posteriors")[place] for place, part in enumerate(parts)]
    scale = np.array([x or 0.0 for x in memberships.agg(*map(F.sum, squares)).first()])
    gap = np.inf
    while True:
        totals = memberships.agg(*(F.sum(_rate(moves, highest) * part) for part in parts)).first()
        short = targets - np.array([x or 0.0 for x in totals])
        before, gap = gap, np.abs(short).max()
        if gap <= CLOSE * targets.sum():
            break
        if gap > (1 - PROGRESS) * before:
            _LOG.warning("the mix stays %.2f %% of all tokens away from its targets", 100 * gap / targets.sum())
            break
        # Rates at their upper bound cannot make up for a shortfall, so it isn't added up.
        moves = np.minimum(moves + short / np.maximum(scale, 1.0), 0.0)
    return moves


def mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    highest: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, posteriors, rate``, the latter 0 to ``highest``.

    ``weights`` gives the wanted share of each domain; domains that it leaves out get none. The
    mix is the largest that has these shares and takes no document more than ``highest`` times.
    ``posteriors`` follow the order of ``model.domains``.
    """
    memberships = save(_memberships(docs, model, id_col, text_col), "memberships")
    if not model.domains:
        return memberships.withColumn("rate", F.lit(float(highest)))
    sums = [F.sum(F.col("n_tokens") * F.col("posteriors")[place]) for place in range(len(model.domains))]
    there = highest * np.array([x or 0.0 for x in memberships.agg(*sums).first()])
    shares = np.array([max(0.0, float(weights.get(domain, 0))) for domain in model.domains])
    if not shares.sum():
        raise ValueError(f"none of the domains {model.domains} has a weight")
    shares /= shares.sum()
    total = min(tokens / share for tokens, share in zip(there, shares, strict=True) if share)
    return memberships.withColumn("rate", _rate(_moves(memberships, total * shares, highest), highest))


def take_copies(rates: DataFrame) -> Column:
    """How often to take a document: its rate, rounded up or down by a hash of its id."""
    chance = F.pmod(F.xxhash64(F.lit("mixing"), rates["doc_id"]), F.lit(1 << 30)) / (1 << 30)
    return F.floor(rates["rate"] + chance).cast("int")


def mix(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` taken as often as their rates say, with all their columns."""
    copies = rates.select(F.col("doc_id").alias("_id"), take_copies(rates).alias("_copies"))
    copies = copies.where("_id IS NOT NULL AND _copies != 1").dropDuplicates(["_id"])
    joined = docs.join(copies, docs[id_col] == copies["_id"], "left")
    times = F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))
    return joined.withColumn("_copy", F.explode(times)).select(*(docs[name] for name in docs.columns))
