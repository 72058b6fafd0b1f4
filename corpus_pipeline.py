"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the next one's documents;
the last returns packed pieces.  ``run`` writes every stage's result as Parquet
under the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.common import read_documents, stored
from tessera.llm.mixing import mix
from tessera.llm.near_copies import one_per_component
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import without_personal_data
from tessera.llm.quality_rules import keep_passing


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return keep_passing(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_per_component(docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return without_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each source's documents as often as its target asks for."""
    return mix(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
