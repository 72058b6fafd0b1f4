"""Ranked keyword search: the highest-scoring documents for each of a set of queries.

Documents are read once per block of queries and reduced to counts of the
block's terms.  Each task then scores its documents term by term, rarest term
first.  A document gets an accumulator when a term first reaches it, until
the terms still to come cannot lift a new document to the k-th best partial
score.  From then on only documents that already have an accumulator are
updated, so the ranking stays exact while common terms touch few documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_documents, stored
from tessera.session import ship_package
from tessera.tables import read_table

TOP = 20
BLOCK_CHARS = 4_000_000     # expected text of the queries that are answered in one pass over the documents
LENGTH_PERCENT = 25         # how much of a term's weight depends on the document's length
SATURATION_PERCENT = 120    # occurrences at which a term in a document of usual length has half its weight

# Letters and digits, and all characters outside ASCII, make up terms; only A-Z change case.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; none for null."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _count_terms(numbers: dict[bytes, int]):
    """Per document: how many terms it has, and which of the numbered ones occur how often."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                lengths, found, times = [], [], []
                for text in part["text"]:
                    terms = terms_of(text)
                    counts = Counter(map(numbers.get, terms))
                    counts.pop(None, None)
                    lengths.append(len(terms))
                    found.append(list(counts.keys()))
                    times.append(list(counts.values()))
                yield part[["id", "no_id"]].assign(n=lengths, terms=found, times=times)
    return run


class TermLists:
    """What each term adds to the scores of a batch of documents."""

    def __init__(self, batch: pd.DataFrame, weights: np.ndarray, documents: int, all_terms: int):
        sizes = batch["terms"].map(len).to_numpy()
        terms = np.concatenate(batch["terms"].to_list()).astype(np.int64)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        self.docs = np.repeat(np.arange(len(batch)), sizes)[order]
        times = np.concatenate(batch["times"].to_list()).astype(np.int64)[order]
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch["n"].to_numpy(np.int64) * documents // max(all_terms, 1)
        self.gains = weights[terms] * (10 ** 9 * times // (1000 * times + SATURATION_PERCENT // 10 * length[self.docs]))
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms, self.gains)
        self.size = len(batch)

    def scores(self, query: list[tuple[int, int]], k: int, least: int) -> np.ndarray:
        """Scores of the documents that can be among the k best and reach ``least``; others may be too low.

        ``query`` holds (term, repeats), rarest first.
        """
        scores = np.zeros(self.size, np.int64)
        ahead = sum(self.most[term] * repeats for term, repeats in query)
        held = None
        for term, repeats in query:
            if held is None:
                kth = np.partition(scores, -k)[-k] if self.size >= k else 0
                if ahead < max(kth, least):
                    held = scores > 0
            own = slice(self.starts[term], self.starts[term + 1])
            docs, gains = self.docs[own], self.gains[own]
            if held is not None:
                known = held[docs]
                docs, gains = docs[known], gains[known]
            scores[docs] += repeats * gains
            ahead -= self.most[term] * repeats
        return scores


def _best_documents(queries: list[list[tuple[int, int]]], weights: np.ndarray, documents: int, all_terms: int, k: int):
    """Per partition: each query's k best documents, better scores first, then smaller ids."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        best = [(none, none, none)] * len(queries)
        for batch in batches:
            if not len(batch):
                continue
            lists = TermLists(batch, weights, documents, all_terms)
            ids, no_id = batch["id"].to_numpy(np.int64), batch["no_id"].to_numpy(np.int64)
            for at, query in enumerate(queries):
                known = best[at]
                least = int(known[0][-1]) if len(known[0]) == k else 1
                scores = lists.scores(query, k, least)
                new = np.flatnonzero(scores >= least)
                if len(new):
                    score, missing, doc = (np.concatenate(pair) for pair in
                                           zip(known, (scores[new], no_id[new], ids[new])))
                    order = np.lexsort((doc, missing, -score))[:k]
                    best[at] = score[order], missing[order], doc[order]
        for at, (score, missing, doc) in enumerate(best):
            if len(score):
                yield pd.DataFrame({"query": at, "score": score, "no_id": missing.astype(bool), "id": doc})
    return run


def _search_block(docs: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """Best documents (query, id, no_id, score) for queries given as counted terms."""
    numbers = {term: at for at, term in enumerate(sorted(set().union(*queries)))}
    counted = stored(docs.mapInPandas(
        _count_terms(numbers), "id long, no_id boolean, n long, terms array<int>, times array<int>"), "lexical-search")
    documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(numbers), np.int64)
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holders[found["term"]] = found["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    ordered = [sorted(((numbers[t], times) for t, times in q.items()), key=lambda q: (holders[q[0]], q[0])) for q in queries]
    return counted.mapInPandas(_best_documents(ordered, weights, documents, all_terms, k),
                               "query int, score long, no_id boolean, id long")


def search(docs: DataFrame, queries: DataFrame, k: int = TOP, *, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best documents for each query: the query's id, ``rank`` from 1, the document's id, ``score``.

    Documents that share no term with a query are not listed.  A query's
    repeated terms count each time.  Query rows equal in id and text count
    once; different texts under one id form one query, and a null id is an id
    like others.  Documents with equal scores are ranked by ascending id,
    null ids last; repeated documents are ranked each.  An empty table on
    either side gives no rows.  Queries are answered in blocks of about
    ``block_chars`` characters, the only part of them that reaches the driver.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(id_col, F.lit(0)).cast("long").alias("id"), F.col(id_col).isNull().alias("no_id"),
                        F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).distinct()
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    id_type = asked.schema["id"].dataType.simpleString()
    results = []
    for block in range(blocks):
        counts: dict = {}
        for query_id, text in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            counts.setdefault(query_id, Counter()).update(terms_of(text))
        names = spark.createDataFrame(list(enumerate(counts)), f"query int, query_id {id_type}")
        if any(counts.values()):
            results.append(_search_block(texts, list(counts.values()), k).join(F.broadcast(names), "query"))
    if not results:
        return spark.createDataFrame([], f"{query_id_col} {id_type}, rank int, {id_col} long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "no_id", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query_id").alias(query_id_col), "rank", F.when(~F.col("no_id"), F.col("id")).alias(id_col), "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
