"""The shingle join compared with comparing every pair of documents."""

from __future__ import annotations

import os
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tessera.llm import shingle_join
from tests.conftest import table_sets

SCHEMA = "doc_id long, text string"


def plain_components(rows, percent=90):
    """{id: (set size, smallest linked id)} by comparing all pairs."""
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
        sets[doc] = frozenset(runs)
    texts = list(set(sets.values()) - {frozenset()})
    group = {s: s for s in texts}

    def top(s):
        while group[s] is not s:
            s = group[s]
        return s
    for at, a in enumerate(texts):
        for b in texts[at + 1:]:
            if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                group[top(a)] = top(b)
    first = {}
    for doc, s in sorted(sets.items()):
        if s:
            first.setdefault(top(s), doc)
    return {doc: (len(s), first[top(s)] if s else doc) for doc, s in sets.items()}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("data_dir", table_sets("sf0.01", "odd"), ids=os.path.basename)
def test_stored_documents(spark, data_dir):
    rows = pd.read_parquet(os.path.join(data_dir, "documents.parquet"), columns=["doc_id", "text"])
    want = plain_components(rows.itertuples(index=False, name=None))
    assert found(shingle_join.similar_document_components(spark, data_dir)) == want


def test_copies_around_the_limit(spark):
    """Made-up texts, each with copies that differ in a few words, and one base that many copies share."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for size in [9, 11, 12, 30, 60, 64, 127, 300, 900] + [80] * 12:
        base = rng.choices(vocabulary, k=size)
        for copy in range(60 if size == 300 else 8):
            words = list(base)
            for _ in range(rng.randint(0, 1 + size // 50)):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    # Made-up odd rows: nothing to compare, one or two words, other case, a very long text and its copy.
    long = " ".join(rng.choices(vocabulary, k=60_000))
    for text in [None, "", " \n", "one", "ONE", "one two", "one two ", "one two three", long, long + " end"]:
        rows.append((len(rows), text))
    rng.shuffle(rows)
    want = plain_components(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 100
    assert found(shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(4))) == want


def test_similar_sets_share_a_signature():
    """Whatever is common, sets above the limit meet; histograms never rule them out."""
    rng = np.random.default_rng(1)
    for percent in (80, 90, 95):
        for n in [10, 25, 64, 130, 700, 5000]:
            counts = rng.integers(0, 50, shingle_join.SLOTS)
            shared = rng.integers(0, 1 << 63, n, np.uint64)
            most = int(n * (Fraction(100, percent) - 1))
            extra = rng.integers(0, 1 << 63, most, np.uint64)
            cut = int(rng.integers(0, most + 1))
            a, b = np.unique(np.append(shared, extra[:cut])), np.unique(np.append(shared, extra[cut:]))
            prefixes = [shingle_join.prefix(s, counts, percent) for s in (a, b)]
            for rare_share in (0, 3, 10):
                signs = []
                for s, p in zip((a, b), prefixes):
                    rare = p % np.uint64(11) < rare_share
                    signs.append(set(p[rare].tolist()) | set(
                        shingle_join.pair_signatures(p[~rare], len(s), percent).tolist()))
                assert len(a) == len(b) == n or signs[0] & signs[1], (percent, n, rare_share)
            unlike = np.bitwise_count((shingle_join.parities(a) ^ shingle_join.parities(b)).view(np.uint64)).sum()
            assert unlike <= len(np.setxor1d(a, b))
            assert shingle_join.may_be_similar(
                shingle_join.histogram(a), shingle_join.histogram(b), len(a) + len(b), percent)


def test_nulls_repeats_extra_columns_and_empty_tables(spark):
    text = " ".join(f"t{k}" for k in range(50))
    df = spark.createDataFrame([(None, text, 1), (4, text, 2), (4, text, 2), (None, None, 3)], SCHEMA + ", key int")
    rows = sorted(map(tuple, shingle_join.similar_documents(df).collect()), key=str)
    assert rows == [(4, 48, 4), (4, 48, 4), (None, 0, None), (None, 48, 4)]
    assert shingle_join.similar_documents(df.limit(0)).count() == 0


def test_sets_with_many_common_signatures_meet_once(spark):
    signatures = {1: [10, 20, 30, 40], 2: [10, 20, 30, 40], 3: [5, 20, 30], 4: [40]}
    rows = spark.createDataFrame([(s, node) for node, own in signatures.items() for s in own], "signature long, node long")
    met = shingle_join.pairs_that_meet(rows, [], lambda a, b: a["a_node"] < b["b_node"])
    assert sorted(map(tuple, met.collect())) == [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4)]
