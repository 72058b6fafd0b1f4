"""Incremental jobs give the same answer as one batch over all rows."""

from __future__ import annotations

import os
import tempfile

from tessera.streaming.jobs import latest_hits_stream
from tessera.streaming.tables import read_table

SCHEMA = "row_id long, full_name string, search_query string, search_query_time string"

# Made-up hits.  The second delivery holds a newer hit, a late hit that is
# older than the stored one, a tie broken by row_id and a hit with no time.
FIRST = [(1, "o/a", "q%3Ax&page=2", "2023-01-01"), (2, "o/a", "q:x", "2023-03-01"),
         (3, "o/b", "lang", None), (4, "o/c", "c", "2023-05-05")]
SECOND = [(5, "o/a", "q:x", "2023-02-01"), (6, "o/b", "lang", "2022-01-01"),
          (7, "o/c", "c", "2023-05-05"), (8, "o/d", "d", "not a date"), (9, "o/d", "d", None)]


def expected(rows):
    import datetime as dt

    def clean(q):
        return q.replace("%22", "").replace('"', "").replace("%3A", ":").split("&page")[0]

    def when(t):
        try:
            return dt.datetime.fromisoformat(t or "2022-10-10")
        except ValueError:
            return None
    best = {}
    for row_id, name, query, time in rows:
        key = (name, clean(query))
        rank = (when(time) is not None, when(time) or dt.datetime.min, -row_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row_id)
    return {k: v[1] for k, v in best.items()}


def test_latest_hit_stream_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(base, "source")
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(os.path.join(source, "d=1"))
    stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(source)
    checkpoint, table = os.path.join(base, "ck"), os.path.join(base, "table")
    latest_hits_stream(stream, checkpoint, table)
    first = {(r.full_name, r.cleaned_search_query): r.row_id
             for r in read_table(spark, table).collect()}
    assert first == expected(FIRST)

    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.parquet(os.path.join(source, "d=2"))
    latest_hits_stream(stream, checkpoint, table)
    both = {(r.full_name, r.cleaned_search_query): r.row_id
            for r in read_table(spark, table).collect()}
    assert both == expected(FIRST + SECOND)


LOAN_SCHEMA = "event_id long, item_uri string, member_id string"
# Made-up lending events in two deliveries: repeated links, a null member, an
# item first seen in the second delivery, and an old item gaining members.
LOANS_FIRST = [(1, "b1", "m1"), (2, "b1", "m2"), (3, "b1", "m2"), (4, "b2", "m1"), (5, "b2", None)]
LOANS_SECOND = [(6, "b1", "m3"), (7, "b2", "m2"), (8, "b3", "m1"), (9, "b3", "m3"), (10, "b1", "m1")]


def batch_projection(rows):
    import itertools
    from collections import Counter, defaultdict
    members = defaultdict(set)
    for _, item, member in rows:
        if item is not None and member is not None:
            members[item].add(member)
    out = Counter()
    for group in members.values():
        for a, b in itertools.combinations(sorted(group), 2):
            out[(a, b)] += 1
    return dict(out)


def test_projection_stream_equals_batch(spark):
    from tessera.streaming.jobs import projection_stream
    base = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(base, "source")
    spark.createDataFrame(LOANS_FIRST, LOAN_SCHEMA).coalesce(1).write.parquet(
        os.path.join(source, "d=1"))
    stream = (spark.readStream.schema(LOAN_SCHEMA).option("recursiveFileLookup", "true")
              .parquet(source))
    checkpoint, table = os.path.join(base, "ck"), os.path.join(base, "table")
    projection_stream(stream, checkpoint, table)
    spark.createDataFrame(LOANS_SECOND, LOAN_SCHEMA).coalesce(1).write.parquet(
        os.path.join(source, "d=2"))
    projection_stream(stream, checkpoint, table)
    got = {(r.source, r.target): r.weight
           for r in read_table(spark, os.path.join(table, "projection")).collect()}
    assert got == batch_projection(LOANS_FIRST + LOANS_SECOND)


def test_dedup_stream_keeps_each_event_once(spark):
    from tessera.streaming.jobs import dedup_events_stream
    base = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(base, "source")
    first = LOANS_FIRST + [LOANS_FIRST[0]]
    # the second delivery repeats events 2 and 4 long after their first copy
    second = LOANS_SECOND + [LOANS_FIRST[1], LOANS_FIRST[3]]
    checkpoint, table = os.path.join(base, "ck"), os.path.join(base, "table")
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, LOAN_SCHEMA).coalesce(1).write.parquet(
            os.path.join(source, f"d={i}"))
        stream = (spark.readStream.schema(LOAN_SCHEMA).option("recursiveFileLookup", "true")
                  .parquet(source))
        dedup_events_stream(stream, checkpoint, table)
    got = sorted(tuple(r) for r in read_table(spark, table, drop=("batch",)).select(
        "event_id", "item_uri", "member_id").collect())
    assert got == sorted(set(LOANS_FIRST + LOANS_SECOND))


def test_bucket_count_is_kept_for_the_life_of_a_table(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(base, "source")
    checkpoint, table = os.path.join(base, "ck"), os.path.join(base, "table")
    spark.conf.set("tessera.stream.buckets", "4")
    try:
        for i, rows in enumerate([FIRST, SECOND]):
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(
                os.path.join(source, f"d={i}"))
            stream = (spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true")
                      .parquet(source))
            latest_hits_stream(stream, checkpoint, table)
            spark.conf.set("tessera.stream.buckets", "64")
    finally:
        spark.conf.unset("tessera.stream.buckets")
    assert os.path.exists(os.path.join(table, "_buckets"))
    stored = spark.read.parquet(table)
    assert stored.agg({"bucket": "max"}).collect()[0][0] < 4
    got = {(r.full_name, r.cleaned_search_query): r.row_id for r in stored.collect()}
    assert got == expected(FIRST + SECOND)


def test_projection_stream_starts_without_a_pair(spark, tmp_path):
    from tessera.streaming.jobs import PROJECTION_SCHEMA, projection_stream
    source, checkpoint, table = (str(tmp_path / n) for n in ("source", "ck", "table"))
    schema = "item_uri string, member_id string"
    for i, rows in enumerate([[("i", "a"), ("j", "b")], [("i", "b"), ("j", None)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/d={i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
        projection_stream(stream, checkpoint, table)
    got = spark.read.schema(PROJECTION_SCHEMA).parquet(f"{table}/projection").drop("bucket").collect()
    assert [tuple(r) for r in got] == [("a", "b", 1)]
