"""Models never learn from documents that are held out, nor from the columns they predict."""

import os
import zlib

from pyspark.sql import functions as F

from shoplens.llm import queries


def part(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_held_out_labels_and_languages_change_nothing(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    number = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    # Made-up values stand in for those of held-out documents.
    docs.withColumn("lang", F.when(number % 4 == 2, "xx").otherwise(F.col("lang"))).write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", F.when(number % 3 == 1, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{tmp_path}/labels.parquet")
    for job, folds, left_out in ((queries.toxicity_scores, 3, 1), (queries.document_languages, 4, 2)):
        found, again = ({row.doc_id: row for row in job(spark, where).collect()} for where in (folder, str(tmp_path)))
        assert all(row.held_out == (part(doc_id, folds) == left_out) for doc_id, row in found.items())
        assert all(abs(row.score - again[doc_id].score) < 1e-6 for doc_id, row in found.items())
