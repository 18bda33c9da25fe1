"""Word hashes of very long texts equal those of their words one by one."""

import random

import numpy as np

from shoplens.llm.repeated_passages import remove_repeated_passages
from shoplens.llm.words import BLOCK_BYTES, word_hashes


def test_texts_longer_than_a_block():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(2000)]
    chosen = rng.choices(words, k=BLOCK_BYTES // 2)
    text = " ".join(chosen)
    assert len(text.encode()) > 2 * BLOCK_BYTES
    single = dict(zip(words, word_hashes(words), strict=True))
    assert (word_hashes([None, text, "a"])[1] == np.concatenate([single[word] for word in chosen])).all()
    assert len(word_hashes(["x" * (3 * BLOCK_BYTES)])[0]) == 1


def test_a_passage_repeated_far_into_a_long_text(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**9)}" for _ in range(150_000)]
    long = [*words, *words[500:560]]
    docs = spark.createDataFrame([(1, " ".join(words[100:130])), (2, " ".join(long))], "doc_id long, text string")
    found = {row.doc_id: (row.n_words, row.n_removed) for row in remove_repeated_passages(docs).collect()}
    assert found == {1: (30, 0), 2: (150_060, 30 + 60)}
