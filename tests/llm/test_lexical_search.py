"""Ranked search compared with SQL over the stored tables and with scoring every document."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import floor, log

import pytest

from tessera.llm import lexical_search
from tests.conftest import table_sets
from tests.oracle import difference, duck

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def plain_search(docs, queries, k):
    """Score every document for every query."""
    def terms(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in queries:
        found = []
        for doc, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score:
                found.append((-score, doc is None, doc or 0, doc))
        out |= {(item, at + 1, row[3], -row[0]) for at, row in enumerate(sorted(found)[:k])}
    return out


@pytest.mark.parametrize("data_dir", table_sets("sf0.01", "odd"), ids=os.path.basename)
def test_matches_sql(spark, data_dir):
    with open(os.path.join(os.path.dirname(lexical_search.__file__), "ranked_documents.sql"), encoding="utf-8") as file:
        only_spark, only_sql, examples = difference(
            lexical_search.ranked_documents(spark, data_dir), duck(data_dir), file.read())
    assert (only_spark, only_sql) == (0, 0), examples


def test_matches_scoring_every_document(spark):
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    docs = [(k, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(600)]
    # Made-up odd rows: no id, no text, no term, copies, a very long text, marks between terms.
    docs += [(None, "w1 w2 rare"), (700, None), (701, "-- !"), (5, docs[5][1]), (702, "W1,w2;É é " * 20000)]
    queries = [(k, " ".join(rng.choices(words, k=12))) for k in range(25)] + [(100, "É w1 w1 rare?"), (101, None), (None, "w3")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = lexical_search.search(spark.createDataFrame(docs, DOCS).repartition(3),
                                      spark.createDataFrame(queries + queries[:3], ITEMS), k=5, block_chars=400)
        assert {tuple(r) for r in found.collect()} == plain_search(docs, queries, 5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_common_terms_open_no_accumulators():
    import numpy as np
    import pandas as pd
    batch = pd.DataFrame({"n": [10] * 50, "terms": [[0, 1]] * 3 + [[1]] * 47, "times": [[1, 1]] * 3 + [[1]] * 47})
    lists = lexical_search.TermLists(batch, np.array([5000, 10]), 50, 500)
    assert (lists.scores([(0, 1), (1, 1)], 3, 1) > 0).sum() == 3


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], DOCS + ", id string")
    items = spark.createDataFrame([(7, "b", 3)], ITEMS + ", rank int")
    assert [tuple(r)[:3] for r in lexical_search.search(docs, items).collect()] == [(7, 1, 1)]
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
