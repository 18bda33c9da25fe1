"""The language of each text, by first telling families of languages apart.

Texts are described by how often short sequences of bytes occur in them. Linear support
vector machines, one for each pair, decide between the families, and then, in the family
chosen, between the languages that are easily mistaken for each other.

Defined cases: a text that is null or has no letter is ``und``, undetermined, with score 0,
and so is every text if there was nothing to learn from. Repeated documents get equal rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_k_per_group

UNDETERMINED = "und"
#: Documents learned from, at most, in equal parts for each language as far as there are any.
TRAINING_DOCUMENTS = 6_000
FEATURES = 2048
BLOCK_BYTES = 1 << 18

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "bn", "mr", "ne", "ur"),
    "semitic": ("ar", "he", "mt"),
}

_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages}
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[:65] = 32  # digits, punctuation and white space all end a word
_LOWER[91:97] = _LOWER[123:128] = 32


def text_features(text: str | None) -> np.ndarray | None:
    """Shares of hashed runs of one to three bytes, or None if the text has no letter."""
    if not isinstance(text, str) or not any(map(str.isalpha, text)):
        return None
    counts = np.zeros(FEATURES)
    data = text.encode()
    for start in range(0, len(data), BLOCK_BYTES):
        one = _LOWER[np.frombuffer(data, np.uint8, min(BLOCK_BYTES + 2, len(data) - start), start)]
        two = one[:-1] * np.uint32(257) + one[1:]
        three = two[:-1] * np.uint32(257) + one[2:]
        for grams in (one, two, three):
            places = (grams * np.uint32(2654435769)) >> np.uint32(32 - 11)
            counts += np.bincount(places, minlength=FEATURES)
    roots = np.sqrt(counts)
    return (roots / np.linalg.norm(roots)).astype(np.float32)


def _separate(texts: np.ndarray, signs: np.ndarray, rounds: int = 100, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by accelerated descent."""
    share = (signs > 0).mean()
    weight = (0.5 / len(signs) / np.where(signs > 0, share, 1 - share)).astype(np.float32)
    plane = ahead = np.zeros(texts.shape[1], np.float32)
    for step in range(rounds):
        short = np.maximum(0, 1 - signs * (texts @ ahead))
        slope = np.float32(penalty) * ahead - 2 * (weight * signs * short) @ texts
        plane, last = ahead - slope / 4, plane
        ahead = plane + np.float32(step / (step + 3)) * (plane - last)
    return plane


@dataclass(frozen=True)
class OneVersusOne:
    """Chooses among classes by the votes of one separating plane for each pair."""

    classes: tuple[str, ...]
    planes: np.ndarray

    @classmethod
    def fit(cls, texts: np.ndarray, names: np.ndarray) -> OneVersusOne:
        classes = tuple(sorted(set(names)))
        planes = []
        for a, b in combinations(classes, 2):
            rows = (names == a) | (names == b)
            planes.append(_separate(texts[rows], np.where(names[rows] == a, 1, -1).astype(np.float32)))
        return cls(classes, np.array(planes).reshape(len(planes), texts.shape[1]))

    def choose(self, text: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, and how sure its closest win is, from 0 to 1."""
        votes, closest = [0.0] * len(self.classes), [np.inf] * len(self.classes)
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), self.planes @ text, strict=True):
            votes[a if margin > 0 else b] += 1
            closest[a], closest[b] = min(closest[a], margin), min(closest[b], -margin)
        best = max(range(len(self.classes)), key=lambda i: (votes[i], closest[i]))
        return self.classes[best], float(1 / (1 + np.exp(-4 * np.clip(closest[best], -50, 50))))


@dataclass(frozen=True)
class LanguageModel:
    families: OneVersusOne | None = None
    languages: dict[str, OneVersusOne] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        features = text_features(text) if self.families else None
        if features is None:
            return UNDETERMINED, 0.0
        family, sure = self.families.choose(np.append(features, np.float32(1)))
        language, surer = self.languages[family].choose(np.append(features, np.float32(1)))
        return language, sure * surer


def learn_languages(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    training_documents: int = TRAINING_DOCUMENTS,
) -> LanguageModel:
    """Learn from a sample of at most ``training_documents`` different texts with a language.

    Each language has an equal part of them, and one text at least.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(language_col).alias("lang"))
    known = known.where("text IS NOT NULL AND lang IS NOT NULL")
    texts_by_language = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    counts = {row.lang: max(1, row.texts) for row in texts_by_language.collect()}
    if not counts:
        return LanguageModel()
    wanted = 0.9 * training_documents / len(counts)
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, wanted / n))))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [text_features(text) for text in batch["text"]]
            rows = [(lang, x.tobytes()) for lang, x in zip(batch["lang"], features, strict=True) if x is not None]
            yield pd.DataFrame(rows, columns=["lang", "features"])

    chosen = known.withColumn("chance", chance).where(F.col("chance") < share[F.col("lang")]).distinct()
    sample = top_k_per_group(chosen, "lang", "chance", "text", max(1, training_documents // len(counts)))
    rows = sample.select("lang", "text").mapInPandas(describe, "lang string, features binary").collect()
    if not rows:
        return LanguageModel()
    texts = np.stack([np.frombuffer(row.features, np.float32) for row in rows])
    texts = np.hstack([texts, np.ones((len(texts), 1), np.float32)])
    names = np.array([row.lang for row in rows])
    families = np.array([_FAMILY.get(name, name) for name in names])
    within = {f: OneVersusOne.fit(texts[families == f], names[families == f]) for f in set(families)}
    return LanguageModel(OneVersusOne.fit(texts, families), within)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([model.predict(text) for text in batch["text"]], columns=["lang_pred", "score"])
            yield found.assign(doc_id=batch["doc_id"].array)[["doc_id", "lang_pred", "score"]]

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(predict, "doc_id long, lang_pred string, score double")
