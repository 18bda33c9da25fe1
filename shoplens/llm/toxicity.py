"""Toxic documents, found by the passages that make them so.

Labelled documents give every word a log-odds score: how much likelier it is in a toxic
document than in another, with a Dirichlet prior taken from both together, which keeps rare
words near zero. A scan in linear time then finds all maximal-scoring segments of a text.

Segments of such scores follow an extreme-value law: in a harmless text of n words,
K n exp(-S) segments of score S or more are expected by chance. The evidence against a text is
how far its segments exceed that. K, the probability that belongs to each evidence, and how
telling a word must be to count, are fitted on a quarter of the training documents, from which
no word scores were learned.

Defined cases: null, empty and unknown texts score as low as the share of toxic labels allows;
without both kinds of label nothing scores above zero. Documents whose id has several labels
count as toxic if any says so; repeated documents get equal rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoplens.llm.words import word_hashes

#: The most labelled documents learned from, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 50_000
#: The most words a model holds, those with the clearest log-odds first.
MODEL_WORDS = 50_000
#: How near to the most telling word the others of a model come at least. Where only toxic texts
#: hold toxic words, the weaker ones are noise; where others hold them too, they are all there is.
#: So a model is made for each of these shares, and the one that explains unseen texts best is kept.
TELLING = (0.75, 0.5, 0.25, 0.0)
#: Words that may seem telling by chance alone; more words seen call for clearer log-odds.
CHANCE_WORDS = 10
#: The prior counts for this share of the words it was taken from.
PRIOR_WEIGHT = 0.1
#: Chance hits expected in a harmless text below which a passage is reported.
SIGNIFICANT = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of single words, sorted by hash, and what turns segment scores into odds."""

    words: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))
    gap: float = 0.0
    k: float = 1.0
    slope: float = 0.0
    offset: float = -np.inf

    def segments(self, words: np.ndarray) -> list[tuple[int, int, float]]:
        """All maximal-scoring segments of a text: first word, last word, score."""
        if not len(self.words) or not len(words):
            return []
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = np.flatnonzero(self.words[place] == words)
        scores = self.scores[place[known]]
        if not (scores > 0).any():
            return []
        found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum with
        total, before = 0.0, -1
        for at, score in zip(known.tolist(), scores.tolist(), strict=True):
            total += self.gap * (at - before - 1)
            before = at
            if score <= 0:
                total += score
                continue
            first, left, right = at, total, total + score
            total = right
            # Join with earlier segments as long as that gives a higher sum than either.
            j = len(found) - 1
            while j >= 0:
                if found[j][2] >= left:
                    j -= 1
                elif found[j][3] >= right:
                    break
                else:
                    first, left = found[j][0], found[j][2]
                    del found[j:]
                    j -= 1
            found.append((first, at, left, right))
        return [(first, last, right - left) for first, last, left, right in found]

    def evidence(self, segments: list[tuple[int, int, float]], length: int) -> float:
        """By how much the segments of a text of ``length`` words exceed what chance explains."""
        chance = np.log(self.k * max(1, length))
        above = sorted((score - chance for *_, score in segments), reverse=True)
        return float(above[0] + sum(x for x in above[1:] if x > 0)) if above else -max(0.0, chance)

    def judge(self, words: np.ndarray) -> tuple[float, list[dict]]:
        """Probability that a text is toxic, and its significant passages."""
        segments = self.segments(words)
        odds = self.offset + self.slope * self.evidence(segments, len(words))
        needed = np.log(self.k * max(1, len(words)) / SIGNIFICANT)
        passages = [
            {"first_word": first, "last_word": last, "score": score}
            for first, last, score in segments
            if score >= needed
        ]
        return float(1 / (1 + np.exp(-np.clip(odds, -700, 700)))) if odds > -700 else 0.0, passages


def _word_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic and other documents each word occurs: ``word, toxic, other``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy() == 1
            words = [np.unique(w) for w in word_hashes(batch["text"], fold_case=True, bare=True)]
            found, place = np.unique(np.concatenate(words), return_inverse=True)
            marks = np.repeat(toxic, [len(w) for w in words])
            counts = {"toxic": np.bincount(place[marks], minlength=len(found))}
            counts["other"] = np.bincount(place[~marks], minlength=len(found))
            yield pd.DataFrame({"word": found.view(np.int64)} | counts)

    counts = texts.mapInPandas(count, "word long, toxic long, other long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    training_documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 1 (toxic) or 0.

    At most ``training_documents`` labels are used, so that they can be sent to every task.
    """
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
    marks = marks.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    texts = texts.join(F.broadcast(marks), "doc_id").select("text", "toxic", part.alias("part"))

    counts = _word_counts(texts.where("part > 0"))
    toxic_words, other_words, vocabulary = counts.agg(F.sum("toxic"), F.sum("other"), F.count("*")).first()
    if not toxic_words or not other_words:
        return ToxicityModel()
    surprise = NormalDist().inv_cdf(1 - min(0.01, CHANCE_WORDS / vocabulary))
    words = toxic_words + other_words
    prior = PRIOR_WEIGHT * (F.col("toxic") + F.col("other"))
    prior_words = PRIOR_WEIGHT * words

    def log_odds(count: str, total: int):
        return F.log((F.col(count) + prior) / (total + prior_words - F.col(count) - prior))

    score = log_odds("toxic", toxic_words) - log_odds("other", other_words)
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior))
    scored = counts.select("word", score.alias("score"), (score / error).alias("z"), "toxic")
    clear = scored.where(F.abs("z") >= surprise).orderBy(F.abs("z").desc(), "word").limit(MODEL_WORDS).collect()
    clear.sort(key=lambda row: row.word % (1 << 64))
    most = max((abs(row.score) for row in clear), default=0.0)
    chosen = [[row for row in clear if abs(row.score) >= share * most] for share in TELLING]
    return _calibrated([_model(rows, toxic_words) for rows in chosen], texts.where("part = 0"))


def _model(rows: list[Row], toxic_words: int) -> ToxicityModel:
    """A model of the given words, in order of their hashes, that is still to be calibrated."""
    telling = sum(row.toxic for row in rows if row.score > 0) / toxic_words
    return ToxicityModel(
        np.array([row.word for row in rows], np.int64).view(np.uint64),
        np.array([row.score for row in rows]),
        gap=float(np.log1p(-min(0.5, max(telling, 1e-4)))),
    )


def _calibrated(models: list[ToxicityModel], texts: DataFrame) -> ToxicityModel:
    """The model that explains texts best of which none knows anything, with K and the odds of
    each evidence fitted on them."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = word_hashes(batch["text"], fold_case=True, bare=True)
            scores = [[[score for *_, score in model.segments(w)] for model in models] for w in words]
            yield pd.DataFrame({"toxic": batch["toxic"], "length": [len(w) for w in words], "scores": scores})

    rows = texts.mapInPandas(scan, "toxic int, length int, scores array<array<double>>").collect()
    toxic = np.array([row.toxic for row in rows], float)
    lengths = np.array([row.length for row in rows], float)
    fitted = [_fitted(model, [row.scores[i] for row in rows], lengths, toxic) for i, model in enumerate(models)]
    return min(fitted, key=lambda found: found[0])[1]


def _fitted(
    model: ToxicityModel, scores: list[list[float]], lengths: np.ndarray, toxic: np.ndarray
) -> tuple[float, ToxicityModel]:
    """How badly the model explains which texts are toxic (log loss), and the model with its fit."""
    best = np.array([max(found, default=0.0) for found in scores])
    harmless = toxic == 0
    chance = (lengths * np.exp(-best))[harmless].sum()
    model = replace(model, k=max(1, int(harmless.sum())) / max(1.0, chance))
    evidence = np.array([model.evidence([(0, 0, s) for s in found], n) for found, n in zip(scores, lengths, strict=True)])
    slope, offset = _odds(evidence, toxic)
    loss = np.logaddexp(0, (1 - 2 * toxic) * (slope * evidence + offset)).sum()
    return float(loss), replace(model, slope=slope, offset=offset)


def _odds(evidence: np.ndarray, toxic: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """Slope and offset of the log-odds of being toxic, by Newton's method."""
    known = np.stack([np.append(evidence, [-3.0, 9.0]), np.ones(len(evidence) + 2)], axis=1)
    toxic = np.append(toxic, [0.0, 1.0])  # one sure case of each kind, for small samples
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(known @ line, -30, 30)))
        bend = (known * (chance * (1 - chance))[:, None]).T @ known + penalty * np.eye(2)
        step = np.linalg.solve(bend, known.T @ (toxic - chance) - penalty * line)
        line += np.clip(step, -1, 1)
    return max(0.0, float(line[0])), float(line[1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, score, passages``, the latter by numbers of words."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            judged = [model.judge(words) for words in word_hashes(batch["text"], fold_case=True, bare=True)]
            scores, passages = zip(*judged, strict=True) if judged else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "passages": passages})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    passage = "struct<first_word:int,last_word:int,score:double>"
    return texts.mapInPandas(judge, f"doc_id long, score double, passages array<{passage}>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.judge(words)[0] for words in word_hashes(texts, fold_case=True, bare=True)])

    return docs.where(score(F.col(text_col)) < limit)
