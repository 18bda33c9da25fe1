"""Exact duplicates: documents whose texts are equal but for the case of A-Z.

Copies are found by comparing whole texts, in three steps that no single popular text can
overload: each task first merges the copies it reads itself, salted groups then merge the
copies of many tasks, and the winners of the salts are merged last. Everything is a
DataFrame operation; texts are compared in full at each step, and digests only route them.

Defined cases: a null text counts as empty; rows without an id form documents with a null
id, which loses to any other; of repeated rows with one id and one text, one is kept.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalised(text: Column) -> Column:
    """The text that is compared: null as empty, A-Z in lower case, the rest unchanged."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain, F.lower(text)).otherwise(folded)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id among the documents with an equal text. With n documents
    there are about sqrt(n) salts, so that neither the members of a salted group nor the
    salts of one text ever exceed about sqrt(n) entries, whatever share of the table they hold.
    """
    salts = max(1, math.isqrt(docs.count()))
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    salted = (
        texts.withColumn("digest", F.sha2("body", 256))
        .groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "body")
        .agg(F.sort_array(F.collect_list(F.struct("doc_id"))).alias("members"))
        .withColumn("winner", F.element_at("members", -1))
    )
    merged = (
        salted.groupBy("digest", "body")
        .agg(
            F.max("winner").alias("keep"),
            F.sum(F.size("members")).alias("group_size"),
            F.collect_list("winner").alias("winners"),
        )
        .select("digest", "keep", "group_size", F.explode("winners").alias("winner"))
    )
    members = salted.select("digest", "winner", "members")
    return (
        members.join(merged, ["digest", "winner"])
        .select("*", F.posexplode("members").alias("place", "member"))
        .select(
            F.col("member.doc_id").alias("doc_id"),
            F.col("keep.doc_id").alias("keep_id"),
            "group_size",
            ((F.col("winner") == F.col("keep")) & (F.col("place") == F.size("members") - 1)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    # As a struct, a null id equals itself. Rows are dealt out by the same two columns for the join
    # and for repeated rows, so that whole texts move only once.
    key = ["_id", "_digest"]
    kept = exact_copies(docs, id_col, text_col).where("kept").select(
        F.struct("doc_id").alias("_id"), F.col("text_sha256").alias("_digest")
    )
    marked = docs.withColumns(
        {"_id": F.struct(F.col(id_col).alias("doc_id")), "_digest": F.sha2(normalised(F.col(text_col)), 256)}
    )
    return marked.join(kept, key, "left_semi").dropDuplicates(key).select(*docs.columns)
