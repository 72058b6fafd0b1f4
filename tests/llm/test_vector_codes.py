"""Vector codes compared with plain Python integers and a full search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """The same codes by a loop over all entries: {id: (code, error)} and the codebooks."""
    kept = sorted((i, v) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(math.floor(256 * x) for x in v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(p, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(p, v[p])[1], []).append(v[p])
            for k, members in groups.items():
                books[p][k] = tuple(sum(c) // len(members) for c in zip(*members))
    found = {}
    for i, v in cut.items():
        best = [nearest(p, v[p]) for p in range(parts)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best))
    return found, books


@pytest.mark.parametrize("width", [1, 3, 4, 6])
def test_nearest_entry_equals_full_search(width):
    rng = np.random.default_rng(width)
    # Few distinct values, so that many distances tie.
    points, entries = rng.integers(-3, 4, (500, width)), rng.integers(-3, 4, (20, width))
    full = ((points[:, None] - entries) ** 2).sum(axis=2)
    chosen, distance = vector_codes.nearest_entries(points, entries)
    assert chosen.tolist() == full.argmin(axis=1).tolist()
    assert distance.tolist() == full.min(axis=1).tolist()


def test_codes_equal_plain_version(spark):
    rng = np.random.default_rng(7)
    rows = [(k, [float(x) for x in np.float32(rng.normal(size=12))], k % 3 or None) for k in range(300)]
    # Made-up odd rows: no vector, a missing or infinite component, equal vectors.
    rows += [(-1, None, 1), (-2, [None] + [0.0] * 11, 1), (-3, [math.inf] * 12, 1), (-4, [math.nan] * 12, 2)]
    rows += [(1000 + k, rows[5][1], None) for k in range(20)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    codes, books = vector_codes.encode_vectors(df, parts=4, entries=8, rounds=2)
    want, want_books = plain_codes(rows, 4, 8, 2)
    assert {r["id"]: (r["code"], r["error"]) for r in codes.collect()} == want
    assert books.tolist() == [[list(e) for e in book] for book in want_books]


def test_query_adds_label_errors(spark, tmp_path):
    rows = [(k, [k / 7] * 16, "label column", None if k % 2 else 5) for k in range(40)] + [(None, [1.0] * 16, "", 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, label int")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.compressed_vectors(spark, str(tmp_path)).collect()
    assert len(found) == 41 and len({r["codebooks_sha256"] for r in found}) == 1
    odd = [r for r in found if r["vec_id"] is not None and r["vec_id"] % 2]
    assert {r["label_error"] for r in odd} == {sum(r["error"] for r in odd)}


def test_empty_table_and_empty_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, _ = vector_codes.encode_vectors(spark.createDataFrame([], schema))
    assert codes.count() == 0
    codes, _ = vector_codes.encode_vectors(spark.createDataFrame([(1, [], 1), (2, [], None), (3, [1.0] * 5, 1)], schema))
    assert codes.count() == 3


def test_very_large_components_are_cut(spark):
    df = spark.createDataFrame([(1, [3e38] * 16, 1), (2, [-3e38] * 16, 1)], "vec_id long, embedding array<float>, label int")
    codes, _ = vector_codes.encode_vectors(df, entries=1)
    assert [r["error"] for r in codes.collect()] == [16 * 2 ** 52] * 2
