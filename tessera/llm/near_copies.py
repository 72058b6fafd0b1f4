"""Near copies by SimHash, found with vantage-point trees.

A text's fingerprint has bit ``i`` set if more than half of its word shingles'
hashes have it set.  Fingerprints within a few bits of each other are linked;
linked documents form components.

Distinct fingerprints are dealt to shards by a vantage-point tree: a node
splits its points by their Hamming distance to a vantage point.  By the
triangle inequality, two points within ``radius`` bits of each other whose
distances lie on different sides of the split are both within ``radius`` of
the border, so a third shard of the border's points makes the search exact.
The same split goes on inside a task until few enough points remain to be
compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tessera.llm.common import read_documents, stored
from tessera.operators.components import connected_components
from tessera.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SHARD_POINTS = 20_000    # expected points of a shard, the unit of work of a task
DIRECT_POINTS = 512      # points compared with each other without a further split
HASH_SEED = 42

_POWERS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 without a word."""
    import xxhash
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*[words[k:] for k in range(min(shingle_words, len(words)))])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(_POWERS[2 * ones > len(hashes)].sum(dtype=np.uint64))


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit column."""
    @pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))
    return of(text)


def split_points(points: np.ndarray, radius: int, vantage: np.uint64) -> list[np.ndarray]:
    """Indices of the near side, the far side and the points around their border."""
    far = np.bitwise_count(points ^ vantage).astype(np.int16)
    middle = int(np.median(far))
    if (far <= middle).all():
        middle -= 1
    near = far <= middle
    border = (far > middle - radius) & (far <= middle + radius)
    return [np.flatnonzero(near), np.flatnonzero(~near), np.flatnonzero(border)]


def pairs_within(points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of distinct points at most ``radius`` bits apart; a pair may come more than once."""
    if len(points) > DIRECT_POINTS:
        parts = split_points(points, radius, points[len(points) // 2])
        # Points that lie too close together to be split are compared in rows below.
        if max(map(len, parts)) < 0.8 * len(points):
            for part in parts:
                yield from pairs_within(points[part], radius)
            return
    for at in range(0, len(points), DIRECT_POINTS):
        rows = points[at:at + DIRECT_POINTS]
        for to in range(at, len(points), DIRECT_POINTS):
            others = points[to:to + DIRECT_POINTS]
            a, b = np.nonzero(np.bitwise_count(rows[:, None] ^ others) <= radius)
            apart = rows[a] < others[b] if to == at else slice(None)
            yield rows[a][apart], others[b][apart]


class ShardTree:
    """Vantage points and split distances that deal fingerprints to shards.

    Its shape comes from a bounded sample and changes only the balance of the
    shards: every fingerprint is dealt, and every close pair meets.
    """

    def __init__(self, sample: np.ndarray, leaf: int, radius: int):
        self.radius = radius
        self.nodes: list[tuple] = []
        self._grow(sample, leaf)

    def _grow(self, points: np.ndarray, leaf: int) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        if len(points) > leaf:
            vantage = points[len(points) // 2]
            parts = split_points(points, self.radius, vantage)
            if max(map(len, parts)) < 0.8 * len(points):
                middle = int(np.bitwise_count(points[parts[0]] ^ vantage).max())
                self.nodes[at] = (vantage, middle, [self._grow(points[p], leaf) for p in parts])
        return at

    def deal(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(shard, indices) for every shard that some of the points go to."""
        todo = [(0, np.arange(len(points)))]
        while todo:
            at, own = todo.pop()
            if not len(own):
                continue
            if not self.nodes[at]:
                yield at, own
                continue
            vantage, middle, children = self.nodes[at]
            far = np.bitwise_count(points[own] ^ vantage).astype(np.int16)
            border = (far > middle - self.radius) & (far <= middle + self.radius)
            todo += zip(children, (own[far <= middle], own[far > middle], own[border]))


def close_pairs(fingerprints: DataFrame, radius: int = MAX_BITS, *, shard_points: int = SHARD_POINTS,
                sample_points: int = 100_000) -> DataFrame:
    """Links ``src``, ``dst`` between distinct fingerprints at most ``radius`` bits apart.

    ``fingerprints`` has one distinct, non-null column ``fp``.  At most about
    ``sample_points`` of them shape the tree.
    """
    n = fingerprints.count()
    share = min(1.0, sample_points / max(n, 1))
    taken = fingerprints.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 20)) < share * (1 << 20))
    sample = np.sort(taken.toPandas()["fp"].to_numpy(np.int64)).view(np.uint64)
    order = np.random.default_rng(0).permutation(len(sample))
    tree = ShardTree(sample[order], max(2, int(shard_points * share)), radius)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fp"].to_numpy(np.int64)
            for shard, own in tree.deal(points.view(np.uint64)):
                yield pd.DataFrame({"shard": shard, "fp": points[own]})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["fp"].to_numpy(np.int64).view(np.uint64)
        found = [np.stack(p) for p in pairs_within(points, radius)]
        pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1).view(np.int64)
        return pd.DataFrame({"src": pairs[0], "dst": pairs[1]})

    return (fingerprints.mapInPandas(deal, "shard int, fp long")
            .groupBy("shard").applyInPandas(search, "src long, dst long"))


def component_labels(marked: DataFrame, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """One row per fingerprint in ``marked``: ``fp``, ``component`` and ``component_id``.

    ``component`` is the smallest fingerprint reachable over links of at most
    ``max_bits`` differing bits, ``component_id`` the smallest id among its
    documents (null if all their ids are null).  Equal texts are one point of
    the search, so a large group of copies costs no more than one document.
    """
    points = stored(marked.groupBy("fp").agg(F.min(id_col).alias("first_id")), "near-copies")
    members = connected_components(close_pairs(points.select("fp"), max_bits))
    named = (points.join(members.withColumnRenamed("id", "fp"), "fp", "left")
             .withColumn("component", F.coalesce("component", "fp")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return named.select("fp", "component").join(smallest, "component")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component of its near copies.

    Texts without a word (null included) share fingerprint 0, linked like any other.
    """
    ship_package(spark)
    marked = stored(read_documents(spark, data_dir)
                    .select("doc_id", simhash(F.col("text")).alias("fp")), "near-copies")
    return marked.join(component_labels(marked), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents left when each group of near copies keeps one, in their own columns.

    The row with the group's smallest id stays (null ids last, repeated ids by
    a hash of their texts; of rows equal in id and text one stays).  Whole
    rows are shuffled once, by that hash, and never stored.
    """
    ship_package(docs.sparkSession)
    key = [F.xxhash64(F.lit(seed), id_col, text_col).alias(f"key{seed}") for seed in (0, 1)]
    marked = stored(docs.select(F.col(id_col).alias("id"), *key, simhash(F.col(text_col)).alias("fp")), "near-copies")
    order = F.struct(F.col("id").isNull(), "id", "key0", "key1")
    first = (marked.join(component_labels(marked, "id"), "fp")
             .groupBy("component").agg(F.min_by(F.struct("key0", "key1"), order).alias("kept")).select("kept.*"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *key)
    return (rows.join(first, ["key0", "key1"], "left_semi")
            .groupBy("key0", "key1").agg(F.first("row").alias("row")).select("row.*"))
