"""Generic table operators: keep-first, latest-wins, keyed updates, reshaping.

Row order is never implicit: every order-sensitive operator takes the column
that defines "first" or "latest" (usually ``row_id`` or ``seq``).  Per-key
reductions are grouped aggregates, so Spark combines partial results before
the shuffle and a hot key costs one small row per map task rather than all
of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import differs
from tessera.session import cut_lineage


def _cols(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def first_non_null(col: str | Column, order_col: str | Column = "row_id") -> Column:
    """Aggregate: the value of the row with the smallest ``order_col`` among
    rows where the column is non-null; null when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    o = F.col(order_col) if isinstance(order_col, str) else order_col
    return F.min_by(c, F.when(c.isNotNull(), o))


def count_distinct_with_null(col: str | Column) -> Column:
    """Aggregate: number of distinct values, null counted as one value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("long")), F.lit(0))


def pick_row(df: DataFrame, keys, order: Column, *, latest: bool = True,
             columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the one with the largest (or smallest) ``order``.

    ``order`` must be non-null and unique within a key (wrap it in a struct
    with a unique tie-breaker).  Runs as a partial aggregation.
    """
    keys = _cols(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    pick = F.max_by if latest else F.min_by
    return (df.groupBy(*keys)
            .agg(pick(payload, order).alias("__row"))
            .select(*keys, *[F.col("__row")[c].alias(c) for c in columns]))


def keep_first(df: DataFrame, keys, order_col: str = "row_id") -> DataFrame:
    """First whole row per key by ``order_col`` (null keys form one group)."""
    return pick_row(df, keys, F.col(order_col), latest=False)


def current_decisions(decisions: DataFrame, keys, seq_col: str = "seq") -> DataFrame:
    """Reduce an append-only decision log to the newest row per key."""
    return pick_row(decisions, keys, F.col(seq_col), latest=True)


def keyed_update(df: DataFrame, updates: DataFrame, key: str | Sequence[str],
                 columns: Sequence[str], marker: str | None = None) -> DataFrame:
    """Overwrite ``columns`` on every row whose key has an update row.

    ``updates`` holds at most one row per key.  Values are replaced even when
    the new value is null; rows without an update keep theirs.  ``marker``
    names an optional boolean column telling which rows were updated.
    """
    keys = _cols(key)
    upd = updates.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in columns],
                         F.lit(True).alias("__matched"))
    joined = df.join(upd, on=keys, how="left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    out = joined.withColumns({c: F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c))
                              for c in columns})
    if marker:
        out = out.withColumn(marker, matched)
    return out.drop("__matched", *[f"__new_{c}" for c in columns])


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Rename every column except ``keep`` to ``prefix + name`` (by name)."""
    keep = set(keep)
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(prefix + c)
                       for c in df.columns])


def ensure_columns(df: DataFrame, spec: dict[str, tuple[str, object]]) -> DataFrame:
    """Add each ``name: (type, default)`` column only when it is absent."""
    missing = {name: F.lit(default).cast(dtype)
               for name, (dtype, default) in spec.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def mismatched(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows whose two columns differ, a null on either side counting as different."""
    return df.filter(differs(a, b))


def union_by_name(frames: Sequence[DataFrame], index_col: str = "input_index") -> DataFrame:
    """Bag union aligned on column names, padded with nulls; ``index_col``
    records which input each row came from (first input 0)."""
    out = None
    for i, frame in enumerate(frames):
        tagged = frame.withColumn(index_col, F.lit(i).cast("long"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def global_position(df: DataFrame, order_col: str, *, position_col: str = "position",
                    total_col: str | None = "total", partitions: int | None = None) -> DataFrame:
    """0-based rank of each row by ``order_col`` (unique), without a single-task sort.

    Rows are range-partitioned by ``order_col``, sorted within partitions and
    written to the checkpoint folder once: range borders are sampled, so a
    second computation could deal the rows differently.  Each written
    partition's row count (one small row per partition) gives its offset, and
    the offset table is joined back.  The total count rides along.
    """
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col)
                         .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumns({
        "__part": F.shiftright(F.col("__mid"), 33),
        "__local": F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    whole = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(whole), F.lit(0)).alias("__offset"),
                            F.sum("__n").over(Window.partitionBy(F.lit(0))).alias("__total"))
    out = ranged.join(F.broadcast(offsets), "__part")
    out = out.withColumn(position_col, (F.col("__offset") + F.col("__local")).cast("long"))
    if total_col:
        out = out.withColumn(total_col, F.col("__total").cast("long"))
    return out.drop("__mid", "__part", "__local", "__offset", "__total")
