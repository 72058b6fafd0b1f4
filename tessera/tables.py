"""Stored tables: where they live and what they look like."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Catalogue columns of the serial records, in table order.
CATALOGUE_COLUMNS = [
    "f245a_title", "f246a_variant_title", "f041a_language", "f008_date1",
    "f362a_dates", "f260a_place", "f260b_publisher", "f310a_frequency",
    "f650a_subject", "f022a_issn", "f300a_extent", "f008_country",
    "f500a_note", "f852_holdings",
]

STAFF_DIRECTORY_COLUMNS = [
    "row_id", "name", "description", "url", "research_area", "research_url",
    "research_description", "committee_member", "committee_title",
]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table (a Parquet file or a folder of files) as a stream."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob keeps the stream source from treating the table file itself as
    # the partition base path; "[t]" matches exactly the table's own name.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
