"""Near duplicates: documents that share most of their word shingles, grouped by links.

Every text gets a signature of minimum hashes, and is posted under coordinate-value pairs of
it. Two similar texts agree in at least ``t`` coordinates, so each needs posting only under
its rarest values, all but ``t - 1`` of those it shares with anyone; the long lists that common
passages cause are thereby skipped. Texts that meet in a list are suspects if one byte of
each coordinate agrees often enough, and connected suspects form a cluster. Meeting alone does
not connect them: in a large corpus, chance meetings would chain most short texts together.

Within a cluster, the coordinates in which two texts agree are counted, and pairs with enough
are confirmed on their full shingle sets. Equal sets are merged beforehand. A large list or
cluster is dealt into blocks that are compared among themselves and with its most typical text;
only texts that this leaves apart are compared with the other blocks. What leaves a task are
few more links than connect its texts, never all pairs.

Defined cases: texts without words have no shingles and link with nothing, and so do rows
without an id, whose ``component_id`` is null. Rows that repeat an id count as one document; if
their texts differ, its links are those of one of them and of every equal text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.storage import save
from shoplens.llm.words import mix, window_hashes, word_hashes

COORDINATES = 48
#: Chance that two texts of just the wanted similarity agree in fewer coordinates than needed.
MISS_CHANCE = 1e-7
#: Texts and shingles of a cluster that are compared in one task.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 21
#: Texts of a posting list whose short signatures are compared in one task.
LIST_TEXTS = 1 << 13

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def needed_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """Coordinates in which texts of the wanted similarity agree, but for MISS_CHANCE."""
    p, missed = percent / 100, 0.0
    for matches in range(coordinates):
        missed += math.comb(coordinates, matches) * p**matches * (1 - p) ** (coordinates - matches)
        if missed > MISS_CHANCE:
            return max(1, matches)
    return coordinates


def shingle_sets(texts: pd.Series, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of ``width`` words in a row; of all words, if there are fewer."""
    return [
        np.unique(window_hashes(words, max(1, min(width, len(words)))))
        for words in word_hashes(texts, fold_case=True)
    ]


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, ~np.uint64(0))
    for start in range(0, len(shingles), 4096):
        products = shingles[start : start + 4096, None] * _FACTORS
        np.minimum(least, products.min(axis=0), out=least)
    return mix(least + _FACTORS).view(np.int64)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            signatures = [_signature(s) if len(s) else None for s in sets]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "signature": signatures,
                    "short": [None if s is None else s.astype(np.uint8).tobytes() for s in signatures],
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, signature array<long>, short binary"
    return docs.mapInPandas(sketch, schema)


def _within(members: DataFrame, link: Callable[[DataFrame], DataFrame], texts: int, weight: int) -> DataFrame:
    """Links between texts of the same ``cluster``: ``a, b``.

    ``link`` finds them among rows that also share a ``cell``. One cell holds about as many
    ``texts`` of a cluster, and as much ``weight``, as given.
    """
    spark = members.sparkSession
    parts = F.ceil(F.greatest(F.count("*") / texts, F.sum("weight") / weight))
    large = save(members.groupBy("cluster").agg(parts.alias("blocks")).where("blocks > 1"), "large")
    centre = F.max_by("doc_id", F.struct("typical", "doc_id")).alias("centre")
    centres = members.join(F.broadcast(large), "cluster").groupBy("cluster", "blocks").agg(centre)
    centres = F.broadcast(save(centres, "clusters"))

    bins = 1 + (members.agg(F.sum("weight")).first()[0] or 0) // weight
    bins = max(bins, int(spark.conf.get("spark.sql.shuffle.partitions")))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    block = F.explode(F.when(F.col("doc_id") == F.col("centre"), every).otherwise(F.array(own)))
    small = F.pmod(F.xxhash64("cluster"), F.lit(bins))
    cell = F.when(F.col("blocks").isNull(), small).otherwise(F.xxhash64("cluster", "block"))
    dealt = members.join(centres, "cluster", "left").withColumn("block", block).withColumn("cell", cell)
    links = save(link(dealt.drop("typical", "weight", "centre", "blocks", "block")), "links")
    if large.isEmpty():
        return links

    # Texts of large clusters that are still apart from the centre meet every other block.
    found = components(links)
    middle = found.select(F.col("node").alias("centre"), F.col("component").alias("middle"))
    middle = F.broadcast(save(centres.join(middle, "centre", "left"), "middles"))
    own_part = found.select(F.col("node").alias("doc_id"), "component")
    among = members.join(middle, "cluster")
    near = F.coalesce(F.col("component") == F.col("middle"), F.col("doc_id") == F.col("centre"))
    apart = save(among.join(own_part, "doc_id", "left").where(~near).drop("component"), "apart")
    teams = F.broadcast(save(apart.groupBy("cluster").agg(parts.alias("teams")), "teams"))
    team = F.pmod(F.xxhash64("doc_id"), "teams")
    all_teams = F.sequence(F.lit(0).cast("long"), F.col("teams") - 1)
    searching = apart.join(teams, "cluster").withColumn("team", team).withColumn("block", F.explode(every))
    searched = among.join(teams, "cluster").withColumn("block", own).withColumn("team", F.explode(all_teams))
    cells = searching.unionByName(searched).withColumn("cell", F.xxhash64("cluster", "block", "team"))
    columns = [name for name in members.columns if name not in ("typical", "weight")]
    return links.union(save(link(cells.select(*columns, "cell")), "links"))


def _alike(cells: DataFrame, needed: int) -> DataFrame:
    """Links of texts that share a ``cell`` and a ``cluster`` and agree in enough short coordinates."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cluster", "doc_id"])
        cluster = rows["cluster"].to_numpy()
        ids, text = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
        short = np.frombuffer(b"".join(rows["short"]), np.uint8).reshape(-1, COORDINATES)
        label, found = np.arange(len(ids)), [np.empty((0, 2), np.int64)]
        at = np.arange(len(rows))
        for gap in range(1, len(rows)):  # each row with the one so many places further on
            at = at[: np.searchsorted(at, len(rows) - gap)]
            at = at[cluster[at] == cluster[at + gap]]
            if not len(at):
                break
            new = at[label[text[at]] != label[text[at + gap]]]
            new = new[np.count_nonzero(short[new] == short[new + gap], axis=1) >= needed]
            if len(new):
                a, b = text[new], text[new + gap]
                found.append(np.stack([ids[a], ids[b]], axis=1))
                np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
                while (label[label] != label).any():
                    label = label[label]
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return cells.groupBy("cell").applyInPandas(compare, "a long, b long")


def _suspects(classes: DataFrame, needed: int) -> DataFrame:
    """Texts that may have near copies, with their ``cluster`` and how ``typical`` they are."""
    posts = classes.select("doc_id", F.explode("signature").alias("value"))
    lengths = save(posts.groupBy("value").agg(F.count("*").alias("length")).where("length > 1"), "lengths")
    shared = F.sort_array(F.collect_list(F.struct("length", "value")))
    rarest = F.expr(f"transform(slice(shared, 1, size(shared) - {needed - 1}), s -> s.value)")
    prefixes = (
        posts.join(lengths, "value")
        .groupBy("doc_id")
        .agg(shared.alias("shared"), F.sum("length").alias("typical"))
        .where(F.size("shared") >= needed)
        .select("doc_id", "typical", rarest.alias("rarest"))
    )
    prefixes = save(prefixes.join(classes.select("doc_id", "short"), "doc_id"), "prefixes")
    posted = prefixes.select("doc_id", "typical", "short", F.explode("rarest").alias("cluster"), F.lit(1).alias("weight"))
    met = components(_within(posted, lambda cells: _alike(cells, needed), LIST_TEXTS, LIST_TEXTS))
    return prefixes.select("doc_id", "typical").join(
        met.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id"
    )


def _agreeing(signatures: np.ndarray, needed: int) -> np.ndarray:
    """Which pairs of texts agree in enough coordinates."""
    matches = np.zeros((len(signatures), len(signatures)), np.uint8)
    for values in signatures.T:
        matches += values[:, None] == values
    return matches >= needed


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of full sets are similar enough, by exact counts."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = count > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each text the first one that it is connected with."""
    label = np.arange(len(linked))
    while True:
        lower = np.where(linked, label, len(label)).min(axis=1, initial=len(label))
        lower = np.minimum(label, lower)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def _confirmed(cells: DataFrame, width: int, percent: int, needed: int) -> DataFrame:
    """Links of the texts that share a ``cell`` and a ``cluster``: ``a, b``."""

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["cluster", "doc_id", "text"]).sort_values(["cluster", "doc_id"])
        found = []
        for _, texts in rows.groupby("cluster"):
            ids = texts["doc_id"].to_numpy()
            linked = _agreeing(np.stack(texts["signature"].to_numpy()), needed)
            if linked.sum() > len(ids):
                linked &= _similar(shingle_sets(texts["text"], width), percent)
                first = _forest(linked)
                found.append(np.stack([ids, ids[first]], axis=1)[first != np.arange(len(ids))])
        return pd.DataFrame(np.concatenate(found or [np.empty((0, 2), np.int64)]), columns=["a", "b"])

    return cells.groupBy("cell").applyInPandas(confirm, "a long, b long")


def _links(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    needed = needed_matches(percent)
    about = classes.select("doc_id", "signature", F.col("n_shingles").alias("weight"))
    suspects = save(_suspects(classes, needed).join(about, "doc_id"), "suspects")
    texts = save(docs.join(suspects, "doc_id"), "suspect-texts")
    return _within(texts, lambda cells: _confirmed(cells, width, percent, needed), BLOCK_TEXTS, BLOCK_SHINGLES)


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if the shingles of ``width`` words that they share are at least
    ``percent`` per cent of those that either has; A-Z count as a-z. ``component_id`` is the
    smallest id reachable over links, and the document with that id is ``kept``.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = save(_sketches(docs, width), "sketches")
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = save(usable.groupBy("digest").agg(F.min("doc_id").alias("first")), "classes")
    members = usable.select("doc_id", "digest").join(firsts, "digest").select("doc_id", "first")
    members = save(members, "members")
    classes = usable.join(firsts.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"])
    classes = save(classes.select("doc_id", "n_shingles", "signature", "short").dropDuplicates(["doc_id"]), "uniques")
    links = _links(docs, classes, width, percent)
    repeated = members.groupBy("doc_id").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    groups = components(links.union(repeated.where("low < high").select("low", "high")))
    placed = members.groupBy("doc_id").agg(F.min("first").alias("first")).join(
        groups, F.col("first") == F.col("node"), "left"
    )
    placed = placed.select("doc_id", F.coalesce("component", "first").alias("component_id"))
    result = sketches.select("doc_id", "n_shingles").join(placed, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay, one document for each group, with all their columns."""
    dropped = near_copies(docs, id_col, text_col, **options).where("NOT kept")
    dropped = dropped.select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
