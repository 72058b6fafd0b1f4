"""Feature reconciliation jobs over ``serial_records``, ``column_profiles``,
``column_mapping`` and the ``feature_decisions`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import blank_to_null as blank_cell, choice_to_category as choice
from tessera.operators import profiles as P
from tessera.session import run_dir, work_dir
from tessera.sources.snapshots import read_or_build as saved_or_built, source_tag
from tessera.tables import CATALOGUE_COLUMNS, read_table


def _records(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "serial_records")


def _profiles(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "column_profiles")


def _decisions(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "feature_decisions")


def profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two corpora's profiles joined by column name."""
    return P.compare_profiles(_profiles(spark, data_dir))


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'tw' profile with every column but the name prefixed."""
    return P.corpus_profile(_profiles(spark, data_dir), "tw").select(
        "column_name", "tw_row_id", "tw_corpus", "tw_unique_values", "tw_category")


def ensure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile comparison carrying (null) decision columns."""
    return P.with_decision_columns(P.compare_profiles(_profiles(spark, data_dir)))


def lookup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profiled name resolved to its first mapped record column."""
    names = (_profiles(spark, data_dir).select("column_name")
             .where(F.col("column_name").isNotNull()).distinct())
    return P.first_mapping(names, read_table(spark, data_dir, "column_mapping")).select(
        "column_name", "record_column")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of every catalogue column per corpus."""
    return P.value_counts(_records(spark, data_dir), CATALOGUE_COLUMNS).select(
        "classification", "column_name", "value", "count")


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank cell counts of every catalogue column per corpus."""
    return P.non_null_counts(_records(spark, data_dir), CATALOGUE_COLUMNS)


def approx_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank counts and approximate distinct counts per corpus and column."""
    return P.approx_profiles(_records(spark, data_dir), CATALOGUE_COLUMNS)


def choice_to_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu answers of the decision log mapped to categories."""
    return _decisions(spark, data_dir).select("seq", choice("menu_answer").alias("category"))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue records with '' and ' ' cells as null."""
    records = _records(spark, data_dir)
    return records.select("record_id", *[blank_cell(c).alias(c) for c in records.columns
                                          if c != "record_id"])


def parse_literal_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null catalogue cell read as a Python literal."""
    return P.typed_cells(_records(spark, data_dir), CATALOGUE_COLUMNS).select(
        "record_id", "column_name", "kind", "json")


def serial_records_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue cells with blank results nulled, written as a table."""
    typed = P.null_blank_literals(P.typed_cells(_records(spark, data_dir), CATALOGUE_COLUMNS))
    path = run_dir(spark, "serial_records_typing")
    typed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _comparison_path(spark, data_dir) -> str:
    return work_dir(spark, "tessera-saved", "profile_comparison",
                    source_tag(data_dir.rstrip("/")))


def read_or_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved profile comparison, built and saved on first use."""
    return saved_or_built(spark, _comparison_path(spark, data_dir),
                          lambda: P.compare_profiles(_profiles(spark, data_dir)))


def apply_feature_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest feature decisions applied to every matching compared column."""
    return P.apply_feature_decisions(P.compare_profiles(_profiles(spark, data_dir)),
                                     _decisions(spark, data_dir))


def feature_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined profile with decisions on the disputed columns, written as
    a table; the comparison is built once and reused on reruns."""
    comparison = read_or_build(spark, data_dir)
    combined = P.apply_feature_decisions(comparison, _decisions(spark, data_dir),
                                         only_disputed=True)
    path = run_dir(spark, "feature_reconciliation")
    combined.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reviewed_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's non-blank cells of the features the reviewer kept, with their types, written as a table.

    Which record columns are read follows from the decisions, and the records
    are scanned once.
    """
    decided = P.apply_feature_decisions(P.compare_profiles(_profiles(spark, data_dir)), _decisions(spark, data_dir))
    kept = P.first_mapping(decided.where("keep_feature and column_name is not null"),
                           read_table(spark, data_dir, "column_mapping"))
    records = _records(spark, data_dir)
    # At most a few features for each column of the catalogue.
    features = [r for r in kept.select("column_name", "feature_type", "record_column").distinct().collect()
                if r["record_column"] in CATALOGUE_COLUMNS]
    cells = F.array(*[F.struct(F.lit(r["column_name"]).alias("feature"),
                               F.lit(r["feature_type"]).cast("string").alias("feature_type"),
                               F.col(r["record_column"]).alias("value")) for r in features])
    if not features:
        cells = F.array().cast("array<struct<feature:string,feature_type:string,value:string>>")
    path = run_dir(spark, "reviewed_catalogue")
    (records.select("record_id", "classification", F.inline(cells))
     .where("value is not null and value not in ('', ' ')").write.parquet(path))
    return spark.read.parquet(path)


def feature_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per disputed column and corpus: value counts and non-null count."""
    queue = P.disputed(P.compare_profiles(_profiles(spark, data_dir)))
    queue = P.first_mapping(queue, read_table(spark, data_dir, "column_mapping"))
    queue = queue.withColumn("classification", F.explode(F.array(*[F.lit(c) for c in P.CORPORA.values()])))
    # The disputed record columns are bounded by the catalogue's width.
    wanted = [r["record_column"] for r in queue.select("record_column").distinct().collect()
              if r["record_column"] in CATALOGUE_COLUMNS]
    records = _records(spark, data_dir)
    counts = (P.value_counts(records, wanted)
              .groupBy("classification", "column_name")
              .agg(F.map_from_entries(F.collect_list(F.struct("value", "count"))).alias("value_counts"))
              if wanted else None)
    nn = P.non_null_counts(records, wanted) if wanted else None
    out = queue
    if wanted:
        nn = nn.withColumnRenamed("column_name", "record_column")
        counts = counts.withColumnRenamed("column_name", "record_column")
        out = (out.join(nn, ["record_column", "classification"], "left")
               .join(counts, ["record_column", "classification"], "left")
               .withColumn("value_counts", F.when(F.col("non_null").isNotNull(),
                                                  F.coalesce("value_counts", F.create_map().cast("map<string,bigint>")))))
    else:
        out = out.withColumns({"non_null": F.lit(None).cast("long"),
                               "value_counts": F.lit(None).cast("map<string,bigint>")})
    return out.select("column_name", "record_column", "tw_category", "serials_category",
                      "classification", "non_null", "value_counts")


def corpus_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each catalogue column tells the two corpora apart.

    ``same_tw`` and ``same_serials`` are the chances that two records of one
    corpus have equal cells, ``cross`` that one record of each has.  ``overlap``
    is 0 where the corpora share no value and about 1 where they use values
    alike.  Blank cells are left out.  Chances come from value counts, so no
    pair of records is built.
    """
    counts = P.value_counts(_records(spark, data_dir), CATALOGUE_COLUMNS)
    tw, serials = (F.sum(F.when(F.col("classification") == c, F.col("count").cast("double")).otherwise(F.lit(0.0)))
                   for c in (P.CORPORA["tw"], P.CORPORA["serials"]))
    values = counts.groupBy("column_name", "value").agg(tw.alias("a"), serials.alias("b"))
    sums = values.groupBy("column_name").agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.sum(F.expr("a * (a - 1)")).alias("aa"),
        F.sum(F.expr("b * (b - 1)")).alias("bb"), F.sum(F.expr("a * b")).alias("ab"))
    columns = spark.range(1).select(F.explode(F.array(*map(F.lit, CATALOGUE_COLUMNS))).alias("column_name"))
    chances = columns.join(sums, "column_name", "left").select(
        "column_name", F.expr("aa / nullif(n_a * (n_a - 1), 0)").alias("same_tw"),
        F.expr("bb / nullif(n_b * (n_b - 1), 0)").alias("same_serials"), F.expr("ab / nullif(n_a * n_b, 0)").alias("cross"))
    return chances.withColumn("overlap", F.expr("2 * cross / nullif(same_tw + same_serials, 0)"))
