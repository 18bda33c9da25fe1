"""Each operator applied to its whole table, given the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    byte_pairs,
    exact_copies,
    importance,
    language,
    lexical_search,
    mixing,
    near_copies,
    neighbours,
    quality_rules,
    repeated_passages,
    token_files,
    toxicity,
    url_filter,
)
from shoplens.sources.workspace import new_work_dir

TOKEN_FILE_VOCABULARY = "byte_bpe_50k.json"
TOKEN_FILE_END_ID = 2
BYTE_PAIR_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


#: Wanted shares of tokens in documents labelled good (1) and poor (0).
QUALITY_WEIGHTS = {"1": 0.95, "0": 0.05}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document once passages of 20 words seen earlier are gone."""
    docs = _table(spark, data_dir, "documents")
    return repeated_passages.remove_repeated_passages(docs, with_text=False)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token file, then say where each document lies in it."""
    path = new_work_dir(spark, "token-file")
    docs = _table(spark, data_dir, "documents")
    token_files.write_token_file(docs, path, tokenizer_path(TOKEN_FILE_VOCABULARY), TOKEN_FILE_END_ID)
    return token_files.token_file_documents(spark, path)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays of each group with equal texts."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), width=3, percent=85)


def _fold(folds: int) -> Column:
    """A fixed part of the documents, by their ids, that models can be tested on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels is held out of training."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_fold(3) != 1)
    model = toxicity.learn_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "passages",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = language.learn_languages(docs.where(_fold(4) != 2))
    return language.identify_languages(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents")
    return byte_pairs.encode_texts(docs, tokenizer_path(BYTE_PAIR_VOCABULARY), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document to take for a corpus with few tokens of poor quality."""
    docs = _table(spark, data_dir, "documents")
    model = mixing.learn_domains(docs, _table(spark, data_dir, "labels"), "quality")
    rates = mixing.mixing_rates(docs, model, QUALITY_WEIGHTS)
    return rates.withColumn("copies", mixing.take_copies(rates))


def best_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    docs = _table(spark, data_dir, "documents")
    weights = importance.importance_weights(docs, _table(spark, data_dir, "benchmark"))
    return importance.draw(weights).select("doc_id", "n_features", "weight", "score", "rank")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document's text is long, varied and compressible enough."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))
