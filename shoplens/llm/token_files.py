"""Token files in which any single token can be read without decoding a block.

Texts are encoded in ascending document order, and the ids are kept as directly addressable
codes. The first level holds the lowest byte of every id; a bitmap says which ids go on, and
the next level holds the next byte of those alone. To follow an id upwards, a reader needs
the number of set bits before it, which a directory gives for every 512 bits. Small ids thus
take one byte and a bit, and each token is found by a few array reads.

The codes lie in Parquet rows of about a million tokens, beside the ids and lengths of their
documents; a document is never split over two rows.

Defined cases: a null or empty text has only the end id; documents without an id come first;
repeated rows are encoded each time they occur.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_TOKENS = 1 << 20
#: Words whose ids a Python worker remembers; beyond it, it starts to learn them anew.
KNOWN_WORDS = 2_000_000
RANK_BITS = 512

FILE_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<bigint>, lengths array<bigint>, "
    "levels array<struct<chunks:binary,more:binary,ranks:binary>>"
)
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_FILE_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("levels", pa.list_(_LEVEL)),
    ]
)


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Ids below 2**32 as levels of byte-wide chunks, each with its bitmap and directory."""
    levels = []
    rest = np.asarray(ids, np.uint32)
    while len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(more, dtype=np.uint32)[RANK_BITS - 1 :: RANK_BITS]])
        levels.append(
            {
                "chunks": rest.astype(np.uint8).tobytes(),
                "more": bits.tobytes(),
                "ranks": before.astype("<u4").tobytes(),
            }
        )
        rest = rest[more] >> np.uint32(8)
    return levels


class TokenBlock(Sequence):
    """The tokens of one row of a token file, read one by one or all together."""

    def __init__(self, levels: list[dict[str, bytes]]) -> None:
        self._levels = [
            (level["chunks"], level["more"], np.frombuffer(level["ranks"], "<u4"))
            for level in levels
        ]

    def __len__(self) -> int:
        return len(self._levels[0][0]) if self._levels else 0

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for depth, (chunks, more, ranks) in enumerate(self._levels):
            value |= chunks[place] << (8 * depth)
            if not more[place >> 3] >> (place & 7) & 1:
                break
            first = place // RANK_BITS * RANK_BITS
            between = int.from_bytes(more[first >> 3 : (place >> 3) + 1], "little")
            place = int(ranks[place // RANK_BITS]) + (between & ((1 << (place - first)) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id of the block, in order."""
        values = np.empty(0, np.uint32)
        for chunks, more, _ in reversed(self._levels):
            level = np.frombuffer(chunks, np.uint8).astype(np.uint32)
            goes_on = np.unpackbits(np.frombuffer(more, np.uint8), count=len(level), bitorder="little")
            level[goes_on.astype(bool)] |= values << np.uint32(8)
            values = level
        return values


class WordEncoder:
    """Encodes texts with the tokenizers library, asking it only once for each frequent word.

    Byte-level vocabularies never join characters across the beginning of a word, that is, a
    space followed by something other than white space, so that words can be encoded apart.
    Texts with any other use of spaces are encoded in one go.
    """

    _OTHER_SPACES = re.compile(r" (?=\s|\Z)")

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._begins = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self._begins[number] = token.startswith("Ġ")
        self._known: dict[str, bytes] = {}
        self._ends: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        # The fast way leaves out where each token lies in the text.
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        # Full stops and commas after a letter are tokens of their own.
        stems = {word: word.rstrip(".,") for word in words}
        stems = {word: stem if stem[-1:].isalpha() else word for word, stem in stems.items()}
        if new := [*dict.fromkeys(stem for stem in stems.values() if stem not in self._known)]:
            ids = self._ids(" " + " ".join(new))
            data, cuts = ids.tobytes(), (4 * np.flatnonzero(self._begins[ids])).tolist()
            parts = [data[start:end] for start, end in pairwise([*cuts, len(data)])]
            self._known.update(zip(new, parts, strict=True))
        for word, stem in stems.items():
            if word != stem:
                end = word[len(stem) :]
                if end not in self._ends:
                    self._ends[end] = self._ids(end).tobytes()
                self._known[word] = self._known[stem] + self._ends[end]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers of this machine."""
        first, *words = text.split(" ")
        if self._OTHER_SPACES.search(text):
            return self._ids(text).tobytes()
        parts = list(map(self._known.get, words))
        if None in parts:
            # Most words are known, so only the others are looked up again.
            gaps = [place for place, part in enumerate(parts) if part is None]
            self._learn([*dict.fromkeys(words[place] for place in gaps)])
            for place in gaps:
                parts[place] = self._known[words[place]]
        return self._ids(first).tobytes() + b"".join(parts)


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(definition: str, run: str) -> WordEncoder:
    """The Python worker's own encoder, kept with the words it knows for the tasks of one run."""
    if run not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[run] = WordEncoder(definition)
    return _ENCODERS[run]


def _writer(definition: str, end_id: int) -> Callable:
    end = np.array([end_id], np.uint32).tobytes()
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition, run)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), np.uint32)
            row = {
                "part": part,
                "start": start,
                "n_tokens": len(ids),
                "doc_ids": doc_ids,
                "lengths": [len(text) // 4 for text in texts],
                "levels": to_levels(ids),
            }
            return pa.RecordBatch.from_pylist([row], _FILE_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, doc_ids, texts, size = start + size, [], [], 0
        if doc_ids:
            yield block()

    return write


def write_token_file(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, add ``end_id`` to each, and write the ids to ``path`` in id order."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_writer(definition, end_id), FILE_SCHEMA)
        .write.parquet(path)
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = TokenBlock(row["levels"]).all().astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["start"] + starts, pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )


def token_file_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before this one. The only thing sent to every
    task is one number for each task that wrote the file.
    """
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    ends = blocks.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    rows = blocks.mapInArrow(_read_blocks, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
