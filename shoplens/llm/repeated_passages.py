"""Repeated passages: words covered by a window that stands word for word somewhere earlier.

Finding the earlier place of every window directly would send every window across the
cluster. Instead, each document offers its non-overlapping blocks of half a window as
anchors. Two equal windows are long enough for each to hold a whole block of the other, so a
window can only be repeated if a rolling probe inside it hits a foreign anchor. Only
stretches around such hits are then compared, window by window, and joined to maximal repeats.

Documents are dealt into groups by their id. A group sends each distinct hash once, packed
and sorted, and gets one bit back for each, so that a passage found in a third of all
documents costs no task more than one entry per group. Windows are equal if two independent
64-bit hashes of their words are, so that chance never removes a word, however large the corpus.

Defined cases: null, empty and short texts have no windows and stay as they are; documents
without an id count as later than all others; rows with the same id count as one after the
other in the order of their texts, and each has its row in the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import window_hashes, word_hashes

#: Text a group of documents holds at most, on average; bounds the memory of a task.
GROUP_BYTES = 32 << 20
#: Text whose hashes one bucket compares, on average; they take about as much room as the text.
BUCKET_BYTES = 64 << 20
SECOND_BASE = 0xD1B54A32D192ED03
NO_ID = (1 << 63) - 1

_REQUEST = "grp int, bucket int, hashes binary, checks binary, firsts binary"
_REPLY = "grp int, bits binary, bucket int"
_ANCHOR = np.uint32(1)


def _ordered(docs: pd.DataFrame) -> pd.DataFrame:
    return docs.sort_values(["doc_id", "text"], na_position="first", ignore_index=True)


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each bucket in sorted ``hashes``, whose highest bits name the bucket."""
    edges = (np.arange(buckets + 1, dtype=np.float64) / buckets * 2.0**64)[1:-1]
    cuts = np.searchsorted(hashes, edges.astype(np.uint64))
    return np.concatenate([[0], cuts]), np.concatenate([cuts, [len(hashes)]])


def _changes(hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Where either of two columns differs from the row before."""
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
    return new


class _Group:
    """The windows of a group of documents, as seen by all three passes over the texts."""

    def __init__(self, docs: pd.DataFrame, window: int, buckets: int) -> None:
        self.docs = _ordered(docs)
        self.window, self.block, self.buckets = window, window // 2, buckets
        self.words = word_hashes(self.docs["text"])
        self.ids = self.docs["doc_id"].to_numpy(np.int64)
        self.probes, self.anchors, self._is_anchor, self._place = self._find_probes()

    def _find_probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of rolling half-windows in order, how many anchors here equal each,
        whether each half-window is an anchor, and its place among the distinct ones."""
        rolling = [window_hashes(words, self.block) for words in self.words]
        is_anchor = np.concatenate(
            [np.arange(len(probes)) % self.block == 0 for probes in rolling] or [np.empty(0, bool)]
        )
        values = np.concatenate(rolling or [np.empty(0, np.uint64)])
        order = np.argsort(values)
        ranked = values[order]
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        place = np.empty(len(ranked), np.int64)
        place[order] = np.cumsum(new) - 1
        anchors = np.bincount(place[is_anchor], minlength=int(new.sum()))
        return ranked[new], anchors, is_anchor, place

    def requests(self, grp: int) -> Iterator[tuple]:
        short = (self.probes >> np.uint64(8)).astype(np.uint32) & ~_ANCHOR | (self.anchors > 0)
        for bucket, (a, b) in enumerate(zip(*_by_bucket(self.probes, self.buckets), strict=True)):
            if b > a:
                yield grp, bucket, short[a:b].astype("<u4").tobytes(), None, None

    def answers(self, replies: pd.DataFrame, hashes: np.ndarray) -> np.ndarray:
        """What the buckets replied to each of the hashes that were sent."""
        found = np.zeros(len(hashes), bool)
        starts, ends = _by_bucket(hashes, self.buckets)
        for bucket, bits in zip(replies["bucket"], replies["bits"], strict=True):
            a, b = starts[bucket], ends[bucket]
            found[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        return found

    def _candidates(self, foreign: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both hashes of the windows around hits, with their documents' rows and first words."""
        hit = foreign[self._place] | (self.anchors[self._place] > self._is_anchor)
        found, checks, rows, starts = [], [], [], []
        seen = 0
        for row, words in enumerate(self.words):
            probes = max(0, len(words) - self.block + 1)
            hits, seen = hit[seen : seen + probes], seen + probes
            windows = len(words) - self.window + 1
            if windows > 0 and hits.any():
                sums = np.concatenate([[0], np.cumsum(hits)])
                near = np.flatnonzero(sums[self.window - self.block + 1 :][:windows] > sums[:windows])
                found.append(window_hashes(words, self.window)[near])
                checks.append(window_hashes(words, self.window, SECOND_BASE)[near])
                rows.append(np.full(len(near), row))
                starts.append(near)
        if not found:
            return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate(found), np.concatenate(checks), np.concatenate(rows), np.concatenate(starts)

    def windows(self, foreign: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct candidate hashes in order, both of each, its first row, and every candidate's
        row, first word, place among the distinct and whether it comes first here.

        ``foreign`` says for each distinct probe whether another group has its anchor.
        """
        values, checks, rows, starts = self._candidates(foreign)
        order = np.lexsort((checks, values))
        ranked, checks = values[order], checks[order]
        new = _changes(ranked, checks)
        place = np.cumsum(new) - 1
        return ranked[new], checks[new], rows[order][new], rows[order], starts[order], place, new


def _foreign_anchors(requests: pd.DataFrame) -> list[bytes]:
    """For each group's hashes, whether another group has an anchor with the same hash."""
    sent = [np.frombuffer(data, "<u4") for data in requests["hashes"]]
    anchors = np.sort(np.concatenate([hashes[hashes & _ANCHOR > 0] for hashes in sent]))
    bits = []
    for hashes in sent:
        wanted = hashes | _ANCHOR
        there = np.searchsorted(anchors, wanted, "right") - np.searchsorted(anchors, wanted)
        bits.append(np.packbits(there > (hashes & _ANCHOR)).tobytes())
    return bits


def _earlier_windows(requests: pd.DataFrame) -> list[bytes]:
    """For each group's windows, whether another group has the same one in an earlier document."""
    sent = [np.frombuffer(data, "<u8") for data in requests["hashes"]]
    firsts = np.concatenate([np.frombuffer(data, "<i8") for data in requests["firsts"]])
    hashes = np.concatenate(sent)
    checks = np.concatenate([np.frombuffer(data, "<u8") for data in requests["checks"]])
    order = np.lexsort((checks, hashes))
    starts = np.flatnonzero(_changes(hashes[order], checks[order]))
    least = np.minimum.reduceat(firsts[order], starts)
    earlier = np.empty(len(hashes), bool)
    earlier[order] = np.repeat(least, np.diff(np.append(starts, len(order)))) < firsts[order]
    return [np.packbits(part).tobytes() for part in np.split(earlier, np.cumsum([*map(len, sent)])[:-1])]


def _answer(requests: DataFrame, decide) -> DataFrame:
    """One reply for each request of a group to a bucket."""

    def reply(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"grp": rows["grp"], "bits": decide(rows), "bucket": rows["bucket"]})

    return requests.groupBy("bucket").applyInPandas(reply, _REPLY)


def _result(docs: pd.DataFrame, removed: list[np.ndarray | None], with_text: bool) -> pd.DataFrame:
    rows = []
    for doc_id, text, gone in zip(docs["doc_id"], docs["text"], removed, strict=True):
        words = text.encode().split() if isinstance(text, str) else []
        kept = words if gone is None else [words[i] for i in np.flatnonzero(~gone)]
        data = b" ".join(kept)
        row = (doc_id, len(words), len(words) - len(kept), hashlib.sha256(data).hexdigest())
        rows.append((*row, data.decode()) if with_text else row)
    columns = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
    return pd.DataFrame(rows, columns=columns[: 4 + with_text])


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 20,
    with_text: bool = True,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_sha256`` and ``kept_text``.

    A word goes if any window of ``window`` words that covers it also begins earlier: in a
    document with a smaller id, or further up in the same one. ``kept_text`` joins the other
    words by single spaces; ``with_text=False`` leaves it out. ``window`` must be even.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(2 * partitions, size // GROUP_BYTES)
    buckets = max(partitions, size // BUCKET_BYTES)
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    texts = docs.select(
        F.pmod(F.xxhash64(doc_id), F.lit(groups)).cast("int").alias("grp"),
        doc_id.alias("doc_id"),
        F.col(text_col).alias("text"),
    )

    def ask_anchors(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        requests = _Group(rows, window, buckets).requests(int(key[0]))
        return pd.DataFrame(requests, columns=["grp", "bucket", "hashes", "checks", "firsts"])

    def ask_windows(key: tuple, rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        group = _Group(rows, window, buckets)
        foreign = group.answers(replies, group.probes)
        hashes, checks, first_rows, *_ = group.windows(foreign)
        firsts = group.ids[first_rows].astype("<i8")
        sent = [
            (int(key[0]), bucket, hashes[a:b].astype("<u8").tobytes(), checks[a:b].astype("<u8").tobytes(), firsts[a:b].tobytes())
            for bucket, (a, b) in enumerate(zip(*_by_bucket(hashes, buckets), strict=True))
            if b > a
        ]
        # The hits travel on, so that the last pass finds the same candidates again. Each group's
        # have a bucket of their own, below 0, so that no task gets those of the whole corpus.
        sent.append((int(key[0]), -1 - int(key[0]), np.packbits(foreign).tobytes(), None, None))
        return pd.DataFrame(sent, columns=["grp", "bucket", "hashes", "checks", "firsts"])

    def decide_windows(rows: pd.DataFrame) -> list[bytes]:
        return list(rows["hashes"]) if rows["bucket"].iloc[0] < 0 else _earlier_windows(rows)

    def remove(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        group = _Group(rows, window, buckets)
        hits = replies.loc[replies["bucket"] < 0, "bits"].iloc[0]
        foreign = np.unpackbits(np.frombuffer(hits, np.uint8), count=len(group.probes)).astype(bool)
        hashes, _, _, doc_rows, starts, place, first = group.windows(foreign)
        earlier = group.answers(replies[replies["bucket"] >= 0], hashes)
        repeated = earlier[place] | ~first
        removed: list[np.ndarray | None] = [None] * len(group.docs)
        order = np.argsort(doc_rows[repeated], kind="stable")
        found_rows, found = doc_rows[repeated][order], starts[repeated][order]
        bounds = np.flatnonzero(np.diff(found_rows)) + 1
        for row, begins in zip(found_rows[np.r_[0, bounds]] if len(found) else (), np.split(found, bounds)):
            change = np.zeros(len(group.words[row]) + 1, np.int64)
            np.add.at(change, begins, 1)
            np.add.at(change, begins + window, -1)
            removed[row] = np.cumsum(change)[:-1] > 0
        return _result(group.docs, removed, with_text)

    by_group = texts.groupBy("grp")
    hits = _answer(by_group.applyInPandas(ask_anchors, _REQUEST), _foreign_anchors)
    asked = by_group.cogroup(hits.groupBy("grp")).applyInPandas(ask_windows, _REQUEST)
    earlier = _answer(asked, decide_windows)
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    schema += ", kept_text string" if with_text else ""
    result = by_group.cogroup(earlier.groupBy("grp")).applyInPandas(remove, schema)
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
