"""Comparing column profiles of two corpora and recording feature decisions.

A *profile* row describes one column of one corpus: its distinct-value count
and a category ('well suited for categorical', 'could be categorical', 'too
many for categorical').  Two corpora are compared column by column; columns
whose categories disagree go to a reviewer, whose answers (an append-only
table) decide whether to keep each feature and with which category type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.literal import literal_cell
from tessera.functions.text import CATEGORIES, blank_to_null, choice_to_category, differs, is_blank
from tessera.operators.frames import current_decisions, ensure_columns, prefix_columns
from tessera.session import ship_package

CORPORA = {"tw": "third_world_serials", "serials": "sampled_serials"}


def corpus_profile(profiles: DataFrame, corpus: str) -> DataFrame:
    """One corpus's profile rows with every column except the name prefixed."""
    side = profiles.where(F.col("corpus") == corpus)
    return prefix_columns(side, f"{corpus}_", keep=["column_name"])


def compare_profiles(profiles: DataFrame, left: str = "tw", right: str = "serials") -> DataFrame:
    """Pairs of the two corpora's profile rows with equal column names (two
    nulls equal) where both distinct counts are known."""
    a = corpus_profile(profiles, left)
    b = corpus_profile(profiles, right).withColumnRenamed("column_name", "__name")
    joined = a.join(b, a["column_name"].eqNullSafe(b["__name"]))
    return (joined.where(F.col(f"{left}_unique_values").isNotNull()
                         & F.col(f"{right}_unique_values").isNotNull())
            .select("column_name", f"{left}_unique_values", f"{left}_category",
                    f"{right}_unique_values", f"{right}_category"))


def with_decision_columns(comparison: DataFrame) -> DataFrame:
    """Add null ``keep_feature`` and ``feature_type`` columns when absent."""
    return ensure_columns(comparison, {"keep_feature": ("boolean", None),
                                       "feature_type": ("string", None)})


def disputed(comparison: DataFrame) -> DataFrame:
    return comparison.where(differs("tw_category", "serials_category"))


def feature_decision_values(decisions: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Newest decision per column as (keep_feature, side, menu category)."""
    current = current_decisions(decisions, ["column_name"])
    return current.select(
        "column_name",
        F.coalesce(F.col("keep_answer") == "y", F.lit(False)).alias("__keep"),
        F.col("side_answer").alias("__side"),
        choice_to_category("menu_answer", categories).alias("__menu"))


def apply_feature_decisions(comparison: DataFrame, decisions: DataFrame, *,
                            only_disputed: bool = False) -> DataFrame:
    """Set ``keep_feature`` and ``feature_type`` from the newest decision of each
    column: kept only on exactly 'y'; the type is the named side's category,
    the menu choice for an empty side answer, else null."""
    dec = feature_decision_values(decisions)
    joined = with_decision_columns(comparison).join(dec, "column_name", "left")
    applies = F.col("__keep").isNotNull()
    if only_disputed:
        applies = applies & differs("tw_category", "serials_category")
    side = F.col("__side")
    ftype = (F.when(side == "tw", F.col("tw_category"))
             .when(side == "serials", F.col("serials_category"))
             .when(side == "", F.col("__menu")))
    return joined.withColumns({
        "keep_feature": F.when(applies, F.col("__keep")).otherwise(F.col("keep_feature")),
        "feature_type": F.when(applies, F.when(F.col("__keep"), ftype))
        .otherwise(F.col("feature_type")),
    }).drop("__keep", "__side", "__menu")


def first_mapping(names: DataFrame, mapping: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Each cleaned name resolved to the record column of its first mapping row
    (null when unmapped).  ``names`` has a ``column_name`` column."""
    first = (mapping.groupBy("cleaned_column_name")
             .agg(F.min_by("column_name", F.col(order_col)).alias("record_column")))
    return names.join(first, names["column_name"] == first["cleaned_column_name"], "left").drop(
        "cleaned_column_name")


def melt_cells(records: DataFrame, columns: Sequence[str], id_cols=("record_id", "classification")) -> DataFrame:
    """(ids..., column_name, value) for every catalogue cell."""
    return records.unpivot(list(id_cols), list(columns), "column_name", "value")


def value_counts(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count of each non-blank value per corpus and column, from one scan."""
    cells = melt_cells(records, columns)
    return (cells.where(F.col("value").isNotNull() & ~is_blank("value"))
            .groupBy("classification", "column_name", "value").count())


def non_null_counts(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-blank cell count per corpus and column (0 included)."""
    aggs = [F.count(blank_to_null(c)).alias(c) for c in columns]
    wide = records.groupBy("classification").agg(*aggs)
    return wide.unpivot(["classification"], list(columns), "column_name", "non_null")


def approx_profiles(records: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Non-blank count and approximate distinct count per corpus and column."""
    cells = melt_cells(records, columns).withColumn("value", blank_to_null("value"))
    return (cells.groupBy("classification", "column_name")
            .agg(F.count("value").alias("non_null"),
                 F.approx_count_distinct("value", rsd).cast("double").alias("approx_unique")))


def typed_cells(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every non-null catalogue cell read as a literal: (kind, json)."""
    ship_package(records.sparkSession)
    cells = melt_cells(records, columns).where(F.col("value").isNotNull())
    return cells.withColumn("lit", literal_cell("value")).select(
        "record_id", "classification", "column_name", F.col("lit.kind").alias("kind"),
        F.col("lit.json").alias("json"))


def null_blank_literals(cells: DataFrame) -> DataFrame:
    """Literal results that are the text '' or ' ' become null."""
    blank = F.col("kind").isin("text", "str") & F.col("json").isin('""', '" "')
    return cells.withColumns({"kind": F.when(~blank, F.col("kind")),
                              "json": F.when(~blank, F.col("json"))})
