import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm.token_files import TokenBlock, to_levels, token_file_documents, write_token_file
from tests.llm.samples import SCHEMA, documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("top", [2, 256, 50_000, 2**32])
def test_every_token_can_be_read_alone(top):
    ids = np.random.default_rng(0).integers(0, top, 3000, dtype=np.uint64).astype(np.uint32)
    ids[::3] &= 0xFF
    block = TokenBlock(to_levels(ids))
    assert (block.all() == ids).all() and len(block) == 3000
    assert [block[i] for i in range(3000)] == ids.tolist()
    assert len(TokenBlock(to_levels(ids[:0]))) == 0


def test_documents_lie_in_the_file_in_order(spark):
    rows = documents(5) + [(5000, "a  b \n c<|endoftext|> \t\n d ", "en", "s", 1)]
    path = tempfile.mkdtemp() + "/tokens"
    write_token_file(spark.createDataFrame(rows, SCHEMA), path, VOCABULARY, 2)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, token_file_documents(spark, path).collect())) == expected


def test_takes_missing_ids_and_an_empty_table(spark):
    for rows, starts in (([], []), ([(None, "a"), (1, None), (1, "b")], [0, 2, 3])):
        path = tempfile.mkdtemp() + "/tokens"
        write_token_file(spark.createDataFrame(rows, "doc_id long, text string"), path, VOCABULARY, 2)
        found = token_file_documents(spark, path).collect()
        assert len(found) == len(starts) and (not found or min(row.start for row in found) == 0)
