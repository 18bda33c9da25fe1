import os
import random
from functools import partial

import pytest
import tiktoken

from shoplens.llm.byte_pairs import _vocabulary, decode_texts, encode_texts, split_texts
from tests.llm.samples import SCHEMA, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tiktoken_encoding():
    with open(RANKS, "rb") as file:
        vocabulary = _vocabulary(file.read())
    return partial(tiktoken.Encoding, pat_str=PATTERN, special_tokens={})("own", mergeable_ranks=vocabulary._ranks)


def odd_texts():
    """Made-up texts of the characters that the split pattern treats apart."""
    rng = random.Random(1)
    signs = ["'", "'", "s", "t", "re", "ve", "ll", "d", " ", " ", "\n", "\t", "1", "²", ".", "é", "日", " ", "\x1c", "🙂"]
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)]


def test_cuts_texts_as_the_pattern_does():
    import regex

    texts = odd_texts()
    assert split_texts(texts) == [regex.findall(PATTERN, text) for text in texts]


def test_encodes_as_tiktoken_and_decodes_to_the_same_bytes(spark, tiktoken_encoding):
    rows = documents(8) + [(9000 + i, text, "en", "s", 1) for i, text in enumerate(odd_texts()[:300])]
    rows += [(8000, "a" * 3000 + "-" * 3000 + "ab" * 2000, "en", "s", 1)]
    found = decode_texts(encode_texts(spark.createDataFrame(rows, SCHEMA), RANKS), RANKS).collect()
    texts = {row[0]: row[1] or "" for row in rows}
    assert len(found) == len(rows)
    for row in found:
        assert row.ids == tiktoken_encoding.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_takes_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (None, None)], "doc_id long, text string")
    assert sorted(len(row.ids) for row in encode_texts(docs, RANKS).collect()) == [0, 1]
    assert decode_texts(encode_texts(docs.limit(0), RANKS), RANKS).collect() == []


def test_decodes_while_encoding_to_the_same_bytes(spark):
    docs = spark.createDataFrame(documents(8), SCHEMA)
    both = encode_texts(docs, RANKS, decode=True)
    assert sorted(both.collect()) == sorted(decode_texts(encode_texts(docs, RANKS), RANKS).collect())
