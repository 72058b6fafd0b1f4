"""SimHash components against exhaustive comparison, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tessera.llm import near_copies
from tessera.operators.components import connected_components


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_long_paths_and_cliques(spark):
    rng = random.Random(1)
    ids = list(range(3000))
    rng.shuffle(ids)
    links = [(ids[k], ids[k + 1]) for k in range(1500)]                       # one long path
    links += [(ids[2000 + a], ids[2000 + b]) for a in range(20) for b in range(a)]  # a clique
    links += [(rng.choice(ids[2100:]), rng.choice(ids[2100:])) for _ in range(400)]
    links += links[:50] + [(b, a) for a, b in links[:50]]
    got = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    want = smallest_reachable(ids, links)
    ends = {n for a, b in links if a != b for n in (a, b)}
    assert {r.id: r.component for r in got} == {n: want[n] for n in ends}
    assert len(got) == len(ends)


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "src long, dst long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b \xc3\x89", b"b \xc3\x89 a", b"\xc3\x89 a b")]
    want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > 3)
    assert near_copies.fingerprint("A b\tÉ\n A B") == want
    assert near_copies.fingerprint("one Two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert near_copies.fingerprint(None) == near_copies.fingerprint(" \n") == 0


def test_every_close_pair_is_found(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 1500, np.uint64) * np.uint64(2) + np.uint64(1)
    near = base[:400] ^ (np.uint64(1) << rng.integers(0, 64, 400, np.uint64))
    near ^= np.uint64(1) << rng.integers(0, 64, 400, np.uint64)
    # A dense ball that no vantage point splits.
    ball = np.array([0, *(1 << k for k in range(64))], np.uint64)
    points = np.unique(np.concatenate([base, near, ball]))
    apart = np.bitwise_count(points[:, None] ^ points)
    want = {frozenset((int(points[a].view(np.int64)), int(points[b].view(np.int64))))
            for a, b in zip(*np.nonzero(apart <= 2)) if a < b}
    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fp long")
    got = near_copies.close_pairs(frame, 2, shard_points=300).collect()
    assert {frozenset((r.src, r.dst)) for r in got} == want


ROWS = [(5, "the quick brown fox jumps", "x"), (3, "THE quick brown fox\njumps", "y"), (9, None, "z"),
        (None, "", "n"), (7, "entirely different words stand here now", "w"), (7, "more words of another kind", "v"),
        (3, "THE quick brown fox\njumps", "y")]


def test_odd_rows_and_kept_documents(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, fp string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = near_copies.near_copy_components(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 9), (3, 3), (3, 3), (5, 3), (7, 7), (7, 7), (9, 9)]
    kept = near_copies.one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fp for r in kept.collect()) == ["v", "w", "y", "z"]
    assert near_copies.one_per_component(docs.where(F.lit(False))).count() == 0
