"""Short codes for embedding vectors: each part of a vector becomes the index of its nearest codebook entry.

All arithmetic is on integers, so a code never depends on the machine or on
the order of additions.  Distances are taken between Walsh-Hadamard
transforms, which multiply every squared distance by the transform's width
and gather most of it in the first, slowly changing coefficients.  The sum
over the coefficients only grows, so an entry is dropped as soon as its part
of the sum exceeds the whole distance of a better one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.session import ship_package
from tessera.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256


def walsh_hadamard(width: int) -> np.ndarray:
    """Rows of +1 and -1 for vectors of up to ``width`` components, in ascending number of sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < width:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1))]


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry (the lower one of equals) and their squared distance."""
    rows = walsh_hadamard(points.shape[1])
    a, b = (v @ rows[:, :points.shape[1]].T for v in (points, entries))
    head = max(1, len(rows) // 4)
    partial = sum((a[:, None, k] - b[None, :, k]) ** 2 for k in range(head))
    bound = ((a - b[partial.argmin(axis=1)]) ** 2).sum(axis=1)
    point, entry = np.nonzero(partial <= bound[:, None])
    partial = partial[point, entry]
    for k in range(head, len(rows)):
        partial = partial + (a[point, k] - b[entry, k]) ** 2
        left = partial <= bound[point]
        point, entry, partial = point[left], entry[left], partial[left]
    order = np.lexsort((entry, partial, point))
    first = order[np.unique(point[order], return_index=True)[1]]
    return entry[first], partial[first] // len(rows)


def scaled_parts(vectors: list, width: int, parts: int) -> np.ndarray:
    """Integer components as (vector, part, position); missing ones at the end count as 0."""
    out = np.zeros((len(vectors), parts * width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    # Within this limit every sum of squares fits in 64 bits.
    limit = 2 ** 30 >> (parts * width - 1).bit_length()
    return np.clip(np.floor(SCALE * out), -limit, limit).astype(np.int64).reshape(-1, parts, width)


def assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part, both as (vector, part)."""
    found = [nearest_entries(vectors[:, p], codebooks[p]) for p in range(len(codebooks))]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _part_sums(codebooks: np.ndarray):
    """Per partition: how many parts chose an entry, and the sums of their components."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(codebooks.shape, np.int64)
        counts = np.zeros((parts, entries), np.int64)
        for batch in batches:
            vectors = scaled_parts(batch["vector"].tolist(), width, parts)
            chosen, _ = assign(vectors, codebooks)
            for p in range(parts):
                np.add.at(sums[p], chosen[:, p], vectors[:, p])
                counts[p] += np.bincount(chosen[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": np.repeat(part, width), "entry": np.repeat(entry, width),
                            "position": np.tile(np.arange(width), len(part)),
                            "n": np.repeat(counts[part, entry], width), "total": sums[part, entry].ravel()})
    return run


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as (part, entry, position), fitted on all rows of ``vectors`` (id, vector).

    They start as the parts of the vectors with the smallest ids.  Every
    round replaces an entry by the floored mean of the parts nearest to it;
    entries that no part chose stay.  Only the codebooks and their sums reach
    the driver.
    """
    length = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-length // parts))
    seeds = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    codebooks = scaled_parts([s["vector"] for s in seeds], width, parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if seeds else 0):
        means = (vectors.select("vector")
                 .mapInPandas(_part_sums(codebooks), "part int, entry int, position int, n long, total long")
                 .groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
                 .toPandas())
        codebooks[means["part"], means["entry"], means["position"]] = means["total"] // means["n"]
    return codebooks


def encode_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that decode them.

    The rows hold ``id``, ``label``, ``code`` (two hex digits a part, so at
    most 256 entries) and ``error``, the squared distance between the scaled
    vector and what its code stands for.  Vectors that are null or hold a null
    or non-finite component are left out.  Repeated rows are rows of their
    own, null ids come last among the starting entries, and an empty table
    gives no rows.  Shorter vectors are filled up with zeros.  Components far
    outside the usual range (65,536 either way in vectors of 64, 4,096 in
    vectors of 1,024) are cut to it.
    """
    ship_package(df.sparkSession)
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = df.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    codebooks = fit_codebooks(kept.select("id", "vector"), parts, entries, rounds)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = scaled_parts(batch["vector"].tolist(), codebooks.shape[2], parts)
            chosen, errors = assign(vectors, codebooks)
            batch["code"] = [bytes(row).hex() for row in chosen.astype(np.uint8)]
            batch["error"] = errors.sum(axis=1)
            yield batch.drop(columns="vector")

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    return kept.mapInPandas(encode, f"id {types['id']}, label {types['label']}, code string, error long"), codebooks


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, with the error of its label and a digest of the codebooks."""
    codes, codebooks = encode_vectors(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
