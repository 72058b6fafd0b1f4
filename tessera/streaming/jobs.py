"""Incremental jobs: newest hit per query, current reviewer decision,
deduplicated lending events and the co-borrowing projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_search_query, parse_query_time
from tessera.operators.graph import pairs_within_groups
from tessera.session import cut_lineage, work_dir
from tessera.sources.snapshots import exists, source_tag
from tessera.streaming.tables import (
    append_new, bucket_of, read_table, run_to_end, table_buckets, upsert_latest)
from tessera.tables import read_stream_table


def _place(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = work_dir(spark, "tessera-streams", job, source_tag(data_dir.rstrip("/")))
    return f"{base}/checkpoint", f"{base}/table"


# --- newest hit per (repository, cleaned query) ------------------------------

def latest_hits_stream(stream: DataFrame, checkpoint: str, table: str) -> None:
    """Keep the newest hit per (full_name, cleaned query) as hits arrive.

    Late hits (query time far before arrival) still compete on query time;
    missing times rank last and ties go to the smallest row_id.
    """
    hits = stream.select(
        "full_name", clean_search_query("search_query").alias("cleaned_search_query"),
        "row_id", parse_query_time("search_query_time").alias("query_time"))
    t = F.col("query_time")

    def order():
        return F.struct(t.isNotNull(), t, -F.col("row_id"))

    run_to_end(hits, checkpoint, lambda df, _id: upsert_latest(
        df, table, ["full_name", "cleaned_search_query"], order))


def hits_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest hit per repository and cleaned query, maintained by a stream."""
    checkpoint, table = _place(spark, "hits_stream_latest", data_dir)
    latest_hits_stream(read_stream_table(spark, data_dir, "repo_hits"), checkpoint, table)
    return read_table(spark, table).select("full_name", "cleaned_search_query", "row_id",
                                           "query_time")


# --- current decision per (entity_kind, entity, stage) -----------------------

DECISION_KEYS = ["entity_kind", "entity", "stage"]


def decisions_stream(stream: DataFrame, checkpoint: str, table: str) -> None:
    """Merge reviewer answers into the current-decision table (highest seq wins,
    whatever the arrival order)."""
    run_to_end(stream, checkpoint, lambda df, _id: upsert_latest(
        df, table, DECISION_KEYS, lambda: F.col("seq")))


def decisions_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current language decision per entity and stage, maintained by a stream."""
    checkpoint, table = _place(spark, "decisions_stream_state", data_dir)
    decisions_stream(read_stream_table(spark, data_dir, "language_decisions"), checkpoint, table)
    return read_table(spark, table).select(
        *DECISION_KEYS, "seq", "keep_answer", "accept_answer", "typed_language", "decided_at")


# --- deduplicated lending events ---------------------------------------------

def dedup_events_stream(stream: DataFrame, checkpoint: str, table: str) -> None:
    """Append each event once, however late its re-deliveries arrive."""
    run_to_end(stream, checkpoint, lambda df, bid: append_new(df, bid, table, ["event_id"]))


def loan_events_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lending events, appended by a stream."""
    checkpoint, table = _place(spark, "loan_events_stream_dedup", data_dir)
    dedup_events_stream(read_stream_table(spark, data_dir, "loan_events"), checkpoint, table)
    return read_table(spark, table, drop=("batch",)).select(
        "event_id", "member_id", "member_name", "item_uri", "item_title", "event_type",
        "start_date", "end_date", "branch", "logged_at")


# --- co-borrowing projection --------------------------------------------------

PROJECTION_SCHEMA = "source string, target string, weight long"


def _projection_batch(batch: DataFrame, batch_id: int, table: str,
                      buckets: int | None = None) -> None:
    spark = batch.sparkSession
    buckets = table_buckets(spark, table, buckets)
    links_path, deltas_path, proj_path = f"{table}/links", f"{table}/deltas", f"{table}/projection"
    links = batch.select("item_uri", "member_id").where(
        F.col("item_uri").isNotNull() & F.col("member_id").isNotNull()).distinct()
    if exists(spark, links_path):
        old = (spark.read.parquet(links_path).where(F.col("batch") < batch_id)
               .select("item_uri", "member_id"))
        links = links.join(old, ["item_uri", "member_id"], "left_anti")
    else:
        old = None
    links = cut_lineage(links)
    # New pairs: two new links of one item, or a new link with an old one.
    pairs = pairs_within_groups(links, "item_uri", "member_id").select(
        F.col("a_member_id").alias("u"), F.col("b_member_id").alias("v"))
    if old is not None:
        touched = old.join(links.select("item_uri").distinct(), "item_uri", "left_semi")
        mixed = (links.withColumnRenamed("member_id", "u")
                 .join(touched.withColumnRenamed("member_id", "v"), "item_uri")
                 .select("u", "v"))
        pairs = pairs.unionByName(mixed)
    deltas = (pairs.select(F.least("u", "v").alias("source"), F.greatest("u", "v").alias("target"))
              .groupBy("source", "target").agg(F.count(F.lit(1)).alias("delta"))
              .withColumn("bucket", bucket_of(["source", "target"], buckets))
              .withColumn("batch", F.lit(batch_id).cast("long")))
    deltas = cut_lineage(deltas)
    (links.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(links_path))
    (deltas.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(deltas_path))
    touched_buckets = deltas.select("bucket").distinct()
    # A batch without pairs leaves no file to take the schema from.
    current = (spark.read.schema(deltas.schema).parquet(deltas_path).where(F.col("batch") <= batch_id)
               .join(F.broadcast(touched_buckets), "bucket", "left_semi")
               .groupBy("bucket", "source", "target").agg(F.sum("delta").cast("long").alias("weight")))
    current = cut_lineage(current)
    (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(proj_path))


def projection_stream(stream: DataFrame, checkpoint: str, table: str) -> None:
    """Maintain member pairs weighted by shared items as lending events arrive.

    Each batch adds only its new (item, member) links; a new link pairs with
    the item's other new links and with its earlier links, and the resulting
    weight increments are logged per batch and summed into the buckets of
    the published projection that they touch.
    """
    run_to_end(stream, checkpoint, lambda df, bid: _projection_batch(df, bid, table))


def member_projection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member co-borrowing projection, maintained by a stream."""
    checkpoint, table = _place(spark, "member_projection_stream", data_dir)
    projection_stream(read_stream_table(spark, data_dir, "loan_events"), checkpoint, table)
    stored = f"{table}/projection"
    if not exists(spark, stored):
        return spark.createDataFrame([], PROJECTION_SCHEMA)
    return spark.read.schema(PROJECTION_SCHEMA).parquet(stored).select("source", "target", "weight")
