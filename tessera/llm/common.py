"""Pieces the text operators share: the documents table, words, stored stages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.tables import read_table

# A word is a run of characters other than space and the ASCII controls 9-13.
# ``bytes.split()`` cuts UTF-8 at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage where several later steps read the same rows: a lost
    executor costs a reread, and every reader sees the same rows.
    """
    path = os.path.join(run_dir(df.sparkSession, job), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold_of(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's decimal text, modulo ``folds``; a null id counts as empty text."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % F.lit(folds)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in array order."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of_kind(spans: str, kind: str) -> Column:
    """Number of spans of one kind in an array column."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
