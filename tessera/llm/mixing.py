"""Mixing sources to target weights with Pareto order sampling.

A source whose target is ``r`` times its size contributes every document
``floor(r)`` times for certain.  The remaining fraction is sampled: documents
are ranked by random odds divided by inclusion odds, and the lowest ranks are
taken until the source's remaining words are reached.  The random numbers are
hashes of the rows, so a rerun takes the same documents.

Ranks are counted in buckets: only a bucket in which a source's quota runs out
is looked at row by row, so no source is ever sorted in one task.  Documents too
long for what is missing are passed over and later ranks fill the rest.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_documents, stored, word_count

WEIGHTS = (3, 1, 2)      # by source in code-point order, repeating
TOTAL_SHARE = 1.5        # words of the mix, as a share of all words
MAX_COPIES = 2.0         # a source's target stops at this multiple of its size
BUCKET_ROWS = 256        # expected rows of a bucket of ranks
MAX_BUCKETS = 1 << 20
SENT_SOURCES = 2000      # up to so many sources, their rows (2 KB each) are sent to every task
SALTS = 64               # beyond that, parts into which each source's documents are dealt


def measured(docs: DataFrame, *keep: str, seed: int = 11) -> DataFrame:
    """Columns ``keep`` of documents, ``source``, ``size`` in words and the row's hash ``draw``.

    Null texts have size 0 and are never taken.  Rows equal in id and text
    share a draw: they are taken or left together.
    """
    return docs.select(*keep, "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """``target`` words of each source, from one row per source with ``source_size``.

    Sources share the total by weight.  A target above ``max_copies`` times
    its source's size stops there and the excess is shared anew.  In order of
    size per weight the capped sources come first, so the level all others
    share is found in one pass over the sources.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                        (rank % len(weights) + 1).cast("int")))
                .withColumn("cap", max_copies * F.col("source_size")))
    everything = Window.partitionBy(F.lit(0))
    before = (Window.orderBy(F.col("cap") / F.col("weight"), "source")
              .rowsBetween(Window.unboundedPreceding, -1))
    total = total_share * F.sum("source_size").over(everything)
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # If this source and all later ones share what the earlier ones leave:
    levelled = weighted.withColumn("level", (total - capped) / sharing)
    settled = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (levelled.withColumn("shared", F.min_by(settled, F.when(settled.isNotNull(), F.col("cap") / F.col("weight")))
                                .over(everything))
            .select("source", "source_size", "n_rows",
                    F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target")))


def with_source(rows: DataFrame, sources: DataFrame, n_sources: int) -> DataFrame:
    """``rows`` with the other columns of their source's row in ``sources``; rows without one go.

    Neither way brings a source's documents together in one task.
    """
    other = sources.withColumnRenamed("source", "s")
    same = F.col("source").eqNullSafe(F.col("s"))
    if n_sources <= SENT_SOURCES:
        return rows.join(F.broadcast(other), same).drop("s")
    salted = other.withColumn("other_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (rows.withColumn("salt", F.pmod("draw", F.lit(SALTS)).cast("int"))
            .join(salted, same & (F.col("salt") == F.col("other_salt"))).drop("s", "salt", "other_salt"))


def _rank(draw: Column, share: Column) -> Column:
    """Pareto rank, random odds over inclusion odds, mapped from (0, inf) to (0, 1).

    A sample with inclusion probabilities ``share`` ends near rank odds of 1,
    the middle of this scale, where buckets are never overfull.
    """
    u = (F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)
    odds = (u / (1 - u)) / (share / (1 - share))
    return odds / (1 + odds)


def _bucket() -> Column:
    return F.floor(_rank(F.col("draw"), F.col("share")) * F.col("buckets"))


def _step(rows: DataFrame, open_sources: DataFrame, n_sources: int) -> DataFrame:
    """Fills what is ``left`` of each open source's quota from the buckets behind ``after``.

    Documents of ``limit`` words or more are passed over.  All others before
    bucket ``last`` are taken, and from it those with the draws ``chosen``: in
    rank order each document that fits, or that ends nearer to the quota than
    the sample is without it and exceeds it by less than a ``mean`` document.
    """
    placed = (with_source(rows.select("source", "size", "draw"), open_sources, n_sources).withColumn("bucket", _bucket())
              .where((F.col("bucket") > F.col("after")) & (F.col("size") < F.col("limit")) & (F.col("size") > 0)))
    up_to = Window.partitionBy("source").orderBy("bucket")
    ends = (placed.groupBy("source", "left", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("filled", F.sum("words").over(up_to)).where(F.col("filled") >= F.col("left")).groupBy("source")
            .agg(F.min(F.struct("bucket", (F.col("left") - F.col("filled") + F.col("words")).alias("missing"))).alias("end"))
            .select("source", F.col("end.bucket").alias("last"), F.col("end.missing").alias("missing")))
    at_end = (with_source(placed, ends, n_sources).where(F.col("bucket") == F.col("last"))
              .groupBy("source", "last", "missing", "mean", "draw")
              .agg(F.sum("size").alias("size"), F.min(_rank(F.col("draw"), F.col("share"))).alias("rank")))

    def fill(got: Column, x: Column) -> Column:
        taken = F.struct(F.greatest(got["left"] - x["size"], F.lit(0.0)).alias("left"),
                         F.concat(got["chosen"], F.array(x["draw"])).alias("chosen"))
        return F.when(x["size"] < got["left"] + F.least(got["left"], F.col("mean")), taken).otherwise(got)
    filled = F.aggregate(F.sort_array(F.collect_list(F.struct("rank", "draw", "size"))),
                         F.struct(F.col("missing").cast("double").alias("left"), F.array().cast("array<bigint>").alias("chosen")), fill)
    chosen = at_end.groupBy("source", "last", "missing", "mean").agg(filled.alias("end")).select(F.col("source").alias("s"), "last", "end")
    return open_sources.drop("left").join(chosen, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "share", "buckets", "mean", "after", "limit", F.coalesce("last", "buckets").alias("last"),
        F.coalesce("end.chosen", F.array().cast("array<bigint>")).alias("chosen"), F.coalesce("end.left", F.lit(0.0)).alias("left"))


def mixing_plan(rows: DataFrame, **targets) -> DataFrame:
    """One row per source: its target, certain copies and the ``steps`` that fill its sample.

    ``rows`` come from ``measured``.  ``share`` is null where nothing is sampled.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = stored(
        source_targets(sizes, **targets)
        .withColumn("whole", F.floor(copies + 1e-9).cast("int"))
        .withColumn("share", F.when(copies > F.col("whole"), copies - F.col("whole")))
        .withColumn("buckets", F.least(F.ceil(F.col("n_rows") / BUCKET_ROWS), F.lit(MAX_BUCKETS))), "mixing")
    n_sources = sources.count()
    still_open = sources.where("share is not null").select(
        "source", "share", "buckets", (F.col("source_size") / F.col("n_rows")).alias("mean"), F.lit(-1).cast("long").alias("after"),
        (F.col("share") * F.col("source_size")).alias("left"), F.lit(math.inf).alias("limit"))
    steps = []
    while not steps or not still_open.isEmpty():
        steps.append(stored(_step(rows, still_open, n_sources), "mixing"))
        still_open = steps[-1].where("left >= 1 and last < buckets - 1").select(
            "source", "share", "buckets", "mean", F.col("last").alias("after"), "left",
            (F.col("left") + F.least("left", "mean")).alias("limit"))
    by_source = (reduce(DataFrame.unionByName, steps).groupBy(F.col("source").alias("s"))
                 .agg(F.collect_list(F.struct("after", "limit", "last", "chosen")).alias("steps")))
    return stored(sources.join(by_source, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "n_rows"), "mixing")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with source, size and draw) plus their plan and ``copies``, how often each is taken."""
    joined = with_source(rows, plan, plan.count()).withColumn("bucket", _bucket())
    sampled = F.exists("steps", lambda s: (F.col("bucket") > s["after"]) & (F.col("size") < s["limit"]) & (
        (F.col("bucket") < s["last"]) | ((F.col("bucket") == s["last"]) & F.array_contains(s["chosen"], F.col("draw")))))
    copies = F.col("whole") + F.coalesce(sampled.cast("int"), F.lit(0))
    return joined.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.lit(0)))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes of it."""
    rows = stored(measured(read_documents(spark, data_dir), "doc_id"), "mixing")
    return with_copies(rows, mixing_plan(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix(docs: DataFrame, **targets) -> DataFrame:
    """The mix itself: each document as often as it is taken, in its own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source")
    plan = mixing_plan(stored(measured(rows), "mixing"), **targets)
    taken = with_copies(measured(rows, "row"), plan).where(F.col("copies") > 0)
    return taken.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")
