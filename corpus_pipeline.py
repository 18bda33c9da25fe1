"""From raw documents to tokens: the stages that prepare a corpus for training.

Toxic documents go first, then exact and near copies; what is left is mixed to the wanted
share of good text, and encoded. Each stage reads what the one before it kept, from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_pairs, exact_copies, mixing, near_copies, toxicity
from shoplens.llm.queries import BYTE_PAIR_VOCABULARY, QUALITY_WEIGHTS, tokenizer_path
from shoplens.llm.storage import save


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't take for toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, _labels(spark, sf_dir)))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_copies.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken at rates that bring poor text down to its wanted share."""
    model = mixing.learn_domains(docs, _labels(spark, sf_dir), "quality")
    return mixing.mix(docs, mixing.mixing_rates(docs, model, QUALITY_WEIGHTS))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document: ``doc_id, n_tokens, ids``."""
    tokens = byte_pairs.encode_texts(docs, tokenizer_path(BYTE_PAIR_VOCABULARY))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("mixing", mixed),
    ("byte_pairs", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
