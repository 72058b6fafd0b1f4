"""Keyed upsert of micro-batches into bucket-partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.frames import pick_row
from tessera.session import cut_lineage
from tessera.sources.snapshots import exists, fs_path

DEFAULT_BUCKETS = 64


def table_buckets(spark: SparkSession, table_path: str, requested: int | None = None) -> int:
    """The bucket count of a keyed table, fixed for the table's lifetime.

    A table records its count in a hidden ``_buckets`` file on first use; an
    existing table always keeps its recorded count, since a different count
    would send a key to a different bucket.  A new table takes ``requested``,
    else the session's ``tessera.stream.buckets``, else 64.
    """
    fs, hpath = fs_path(spark, table_path)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(hpath, "_buckets")
    if fs.exists(marker):
        stream = fs.open(marker)
        try:
            return int(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip())
        finally:
            stream.close()
    n = int(requested or spark.conf.get("tessera.stream.buckets", str(DEFAULT_BUCKETS)))
    out = fs.create(marker, True)
    try:
        out.write(bytearray(str(n).encode()))
    finally:
        out.close()
    return n


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert_latest(batch: DataFrame, table_path: str, keys: Sequence[str],
                  order: Callable[[], Column], buckets: int | None = None) -> None:
    """Merge ``batch`` into the table: per key the row with the largest
    ``order()`` wins, whether it arrived now or earlier."""
    spark = batch.sparkSession
    buckets = table_buckets(spark, table_path, buckets)
    rows = batch.withColumn("bucket", bucket_of(keys, buckets))
    if exists(spark, table_path):
        touched = rows.select("bucket").distinct()
        old = spark.read.parquet(table_path).join(F.broadcast(touched), "bucket", "left_semi")
        rows = old.unionByName(rows)
    merged = pick_row(rows.withColumn("__ord", order()), [*keys, "bucket"], F.col("__ord"))
    merged = cut_lineage(merged.drop("__ord"))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table_path))


def append_new(batch: DataFrame, batch_id: int, table_path: str, keys: Sequence[str]) -> None:
    """Append rows whose key the table does not hold yet (one per key).

    Rows land in partition ``batch=<id>``, overwritten as a whole, so a
    replayed batch rewrites its own rows instead of adding them twice.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(list(keys))
    if exists(spark, table_path):
        seen = spark.read.parquet(table_path).where(F.col("batch") < batch_id).select(*keys)
        rows = rows.join(seen, list(keys), "left_anti")
    rows = cut_lineage(rows.withColumn("batch", F.lit(batch_id).cast("long")))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(table_path))


def run_to_end(stream: DataFrame, checkpoint: str,
               handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``handle`` and stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_table(spark: SparkSession, table_path: str, drop: Sequence[str] = ("bucket",)) -> DataFrame:
    return spark.read.parquet(table_path).drop(*drop)
