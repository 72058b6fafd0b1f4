"""Lending-library graph jobs over ``loan_events``.

Members borrow items; each event row links a member to an item.  The jobs
build the bipartite member-item graph, ordered co-borrowing counts, the
member network and the weighted member projection.  Identical re-deliveries
of an event share its ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.frames import pick_row
from tessera.operators.graph import ordered_cooccurrence, pair_tasks, projection_centrality, weighted_projection
from tessera.session import run_dir
from tessera.tables import read_table

# Attribute spec of a lending event: attribute name -> source column.
EVENT_ATTRIBUTES = {"name": "member_name", "title": "item_title", "type": "event_type",
                    "branch": "branch"}


def _events(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "loan_events")


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lending rows per member and item."""
    return (_events(spark, data_dir).groupBy("member_id", "item_uri")
            .agg(F.count(F.lit(1)).alias("size")))


def attribute_map(spec: dict[str, str]):
    """Map of attribute name to value for one row, leaving out nulls."""
    pairs = [x for name, col in spec.items() for x in (F.lit(name), F.col(col))]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def map_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lending event's attribute map."""
    return _events(spark, data_dir).select("event_id",
                                           attribute_map(EVENT_ATTRIBUTES).alias("attrs"))


def collect_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, its borrowers in event order, all and distinct.

    Copies of an event are folded into a count before collecting, and the
    distinct list is built from each member's first event only.
    """
    events = _events(spark, data_dir)
    folded = (events.groupBy("item_uri", "event_id", "member_id")
              .agg(F.count(F.lit(1)).alias("n")))
    every = (folded.groupBy("item_uri")
             .agg(F.array_sort(F.collect_list(F.struct("event_id", "member_id", "n"))).alias("e"))
             .select("item_uri", F.flatten(F.transform(
                 "e", lambda s: F.array_repeat(s["member_id"], s["n"].cast("int")))).alias("members")))
    firsts = (events.groupBy("item_uri", "member_id").agg(F.min("event_id").alias("first"))
              .groupBy("item_uri")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("first", "member_id"))),
                               lambda s: s["member_id"]).alias("distinct_members")))
    return every.join(firsts, "item_uri").select("item_uri", "members", "distinct_members")


def bipartite_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member and item nodes, the latest event giving each node's attributes."""
    events = _events(spark, data_dir)
    members = pick_row(events.select(F.col("member_id").alias("id"), "event_id", "member_name"),
                       ["id"], F.col("event_id"), columns=["member_name"])
    items = pick_row(events.select(F.col("item_uri").alias("id"), "event_id", "item_title"),
                     ["id"], F.col("event_id"), columns=["item_title"])
    nodes = (members.withColumn("__m", F.lit(True))
             .join(items.withColumn("__i", F.lit(True)), "id", "full"))
    is_item = F.coalesce(F.col("__i"), F.lit(False))
    return nodes.select(
        "id", F.when(is_item, F.lit("books")).otherwise(F.lit("members")).alias("group"),
        F.when(is_item, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("bipartite"),
        F.col("member_name").alias("name"), F.col("item_title").alias("title"))


def loan_bipartite_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-item edges, the latest event giving each edge's attributes."""
    return pick_row(_events(spark, data_dir), ["member_id", "item_uri"], F.col("event_id"),
                    columns=["event_type", "start_date", "end_date"])


def _cooccurrence(events: DataFrame) -> DataFrame:
    return ordered_cooccurrence(events.select("item_uri", "member_id", "event_id"),
                                "item_uri", "member_id", "event_id")


def cooccurrence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered member pairs per item, counted over event positions."""
    return _cooccurrence(_events(spark, data_dir)).select("source", "target", "item_uri", "counts")


def member_edges(cooc: DataFrame, tasks: int) -> DataFrame:
    """One undirected edge per member pair; the record with the largest
    (source, target, item) supplies the edge's item and count.  ``tasks`` share the pairs."""
    lo, hi = F.least("source", "target"), F.greatest("source", "target")
    return (cooc.withColumns({"lo": lo, "hi": hi}).repartition(tasks, "lo", "hi").groupBy("lo", "hi")
            .agg(F.max_by(F.struct("item_uri", "counts"),
                          F.struct("source", "target", "item_uri")).alias("e"))
            .select(F.col("lo").alias("source"), F.col("hi").alias("target"), "e.item_uri", "e.counts"))


def unipartite_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member network; node and edge tables are written as well."""
    events = _events(spark, data_dir)
    edges = member_edges(_cooccurrence(events), pair_tasks(events, "item_uri"))
    path = run_dir(spark, "unipartite_network")
    events.select(F.col("member_id").alias("id")).distinct().write.mode("overwrite").parquet(
        f"{path}/nodes")
    edges.write.mode("overwrite").parquet(f"{path}/edges")
    return spark.read.parquet(f"{path}/edges")


def member_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members connected by the number of distinct items both borrowed."""
    return weighted_projection(_events(spark, data_dir), "item_uri", "member_id")


def member_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each member is to the co-borrowing network, and the total weight of their links."""
    return projection_centrality(_events(spark, data_dir), "item_uri", "member_id")
