"""Properties over the stored hits: idempotent steps and partition independence."""

from __future__ import annotations

import os

import pytest

from tessera.operators import language as L
from tessera.tables import read_table
from tests.conftest import table_sets
from tests.oracle import rows_of_spark

DATA = table_sets("sf0.001", "odd")


def same_rows(a, b) -> bool:
    cols = sorted(a.columns)
    return sorted(a.columns) == sorted(b.columns) and rows_of_spark(a, cols) == rows_of_spark(b, cols)


@pytest.fixture(scope="module", params=DATA, ids=os.path.basename)
def hits(spark, request):
    return L.with_cleaned_query(L.sentinel_to_null(read_table(spark, request.param, "repo_hits")))


def test_fill_within_entity_is_idempotent(hits):
    once = L.fill_within_entity(hits, "full_name")
    assert same_rows(L.fill_within_entity(once, "full_name"), once)


def test_latest_per_key_is_idempotent(hits):
    once = L.latest_per_key(hits, "full_name")
    assert same_rows(L.latest_per_key(once, "full_name"), once)


def test_queue_decisions_are_idempotent(spark, hits):
    decisions = read_table(spark, DATA[0], "language_decisions")
    once = L.apply_queue_decisions(hits, decisions, "full_name", kind="repo", marker=None)
    twice = L.apply_queue_decisions(once, decisions, "full_name", kind="repo", marker=None)
    assert same_rows(twice, once)


@pytest.mark.parametrize("step", [
    lambda h: L.fill_within_entity(h, "full_name"),
    lambda h: L.latest_per_key(h, "full_name"),
    lambda h: L.repair_queries(h, "full_name"),
    lambda h: L.clean_search_results(h, "full_name", "description", is_repo=True),
], ids=["fill_within_entity", "latest_per_key", "repair_queries", "clean_search_results"])
def test_results_do_not_depend_on_partitioning(hits, step):
    assert same_rows(step(hits.repartition(1)), step(hits.repartition(7, "row_id")))
