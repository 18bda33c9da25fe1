import os

import corpus_pipeline


def test_each_stage_keeps_whole_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        if name != "byte_pairs":
            assert kept.columns == docs.columns
            kept = spark.createDataFrame(kept.collect(), docs.schema)
            assert kept.exceptAll(docs).isEmpty()
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    assert docs.columns == ["doc_id", "n_tokens", "ids"]


def run_on(spark, tmp_path, docs, labels):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return corpus_pipeline.run(spark, str(tmp_path)).collect()


def test_odd_rows_pass_through(spark, data_root, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "odd", "labels.parquet"))
    # Made-up odd rows: repeated, without text, without id, blank.
    odd = spark.createDataFrame(
        [(-1, None), (-1, None), (-2, " \n"), (None, "a text of its own without an id"), (-3, "x"), (-3, "x")], "doc_id long, text string"
    )
    found = run_on(spark, tmp_path, docs.unionByName(odd, allowMissingColumns=True), labels.unionByName(labels))
    ids = [row.doc_id for row in found]
    assert len(set(ids)) == len(ids) > 0.5 * docs.count()
    assert None in ids and -3 in ids


def test_empty_tables_and_no_labels(spark, data_root, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.001", "labels.parquet"))
    assert run_on(spark, tmp_path / "empty", docs.limit(0), labels) == []
    assert len(run_on(spark, tmp_path / "unlabelled", docs, labels.limit(0))) > 0.6 * docs.count()
