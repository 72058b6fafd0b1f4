"""Mixing against targets computed step by step."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import mixing


def targets_by_steps(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while True:
        level = left / max(sum(weight[s] for s in open_), 1)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        open_ -= over


def made_up_documents(spark, n=6000):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 41 == 0, None).otherwise(
        F.concat(F.lit("s"), F.col("id") % 7))
    words = F.array_repeat(F.lit("w"), (F.pmod(F.xxhash64("id"), F.lit(90)) + 1).cast("int"))
    return spark.range(n).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words).alias("text"),
                                 source.alias("source"), F.lit("x").alias("size"))


def test_sources_come_near_their_targets(spark):
    docs = made_up_documents(spark)
    rows = mixing.measured(docs, "doc_id")
    got = mixing.with_copies(rows, mixing.mixing_plan(rows)).collect()
    assert len(got) == 6000
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        size[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert target == pytest.approx(targets_by_steps(size))
    for source, words in taken.items():
        assert abs(words - target[source]) <= 100
    again = mixing.with_copies(rows.repartition(5), mixing.mixing_plan(rows)).collect()
    assert {r.doc_id: r.copies for r in got} == {r.doc_id: r.copies for r in again}


def test_many_sources_join_alike(spark, monkeypatch):
    rows = mixing.measured(made_up_documents(spark), "doc_id")

    def copies():
        return {r.doc_id: r.copies for r in mixing.with_copies(rows, mixing.mixing_plan(rows)).collect()}
    few = copies()
    monkeypatch.setattr(mixing, "SENT_SOURCES", 0)
    assert copies() == few


def test_every_document_of_a_source_has_the_same_chance(spark):
    docs = made_up_documents(spark)
    share = []
    for seed in range(5):
        rows = mixing.measured(docs.where("source = 'hot'"), "doc_id", seed=seed)
        plan = mixing.mixing_plan(rows, total_share=0.3)
        long_ones = F.avg(F.when(F.col("size") > 60, F.col("copies")))
        share.append(mixing.with_copies(rows, plan).agg(long_ones).first()[0])
    assert sum(share) / 5 == pytest.approx(0.3, abs=0.04)


def test_a_very_long_document_leaves_no_gap(spark):
    words = F.when(F.col("id") == 0, 300_000).otherwise(400)
    docs = spark.range(1001).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.array_repeat(F.lit("w"), words)).alias("text"),
                                    F.lit("a").alias("source"))
    for seed in range(6):
        rows = mixing.measured(docs, "doc_id", seed=seed)
        taken = mixing.with_copies(rows, mixing.mixing_plan(rows, total_share=0.5)).agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
        assert abs(taken - 350_000) <= 200


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (None, "x y", None, "b"), (None, "x y", None, "b"), (2, "", "", "c"), (2, "p q r", "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {r.copies for r in mixed.collect()} <= {"b", "d"}
    assert mixing.mix(docs.where("false")).count() == 0
