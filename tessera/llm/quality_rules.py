"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy (a set of rules) can be applied,
changed and compared later without reading the texts again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tessera.llm.common import read_documents
from tessera.session import ship_package

SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
            "n_repeat_words", "n_upper", "n_letters")


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a window of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(seen) + ids[2:]
    order = windows.argsort(kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    inside = np.zeros(len(words), bool)
    for at in (order[1:][same], order[:-1][same]):
        for k in range(3):
            inside[at + k] = True
    return int(inside.sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; null counts as empty."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    white = len(raw) - sum(map(len, words))
    upper = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lower = len(raw) - len(raw.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    return (len(words), len(text) - white, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words), upper, upper + lower)


@pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measure(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES))


def _share_over(m: Column, count: str, percent: int, of: str) -> Column:
    return 100 * m[count] > percent * m[of]


# Rule name -> the condition, on the measures, under which a document fails.
# The order fixes the bits: append new rules at the end.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: _share_over(m, "n_repeat_words", 50, "n_words"),
    "symbols": lambda m: _share_over(m, "n_symbols", 30, "n_words"),
    "duplicate_lines": lambda m: _share_over(m, "n_dup_lines", 60, "n_lines"),
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
    "capitals": lambda m: _share_over(m, "n_upper", 60, "n_letters"),
}

# Policy version -> the rules that reject a document under it.
POLICIES = {
    "basic": ("few_words", "repeated_words"),
    "full": tuple(RULES),
}


def mask_of(policy: str) -> int:
    """Bitmask of a policy's rules."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures`` and the bitmask ``failed`` added.

    A null text is measured as an empty one, which fails ``few_words``.
    Repeated rows each get their own entry; existing columns of these two
    names are replaced; an empty table gives an empty ledger.
    """
    ship_package(docs.sparkSession)
    measured = docs.withColumn("measures", _measure(F.col(text_col)))
    bits = [F.when(rule(F.col("measures")), F.lit(1 << bit)).otherwise(F.lit(0))
            for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """True for ledger rows where none of the policy's rules failed."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those only it fails.

    Dropping a rule from the policy would bring back its ``only`` documents.
    Entries are counted by failure mask first, so at most one row per mask and
    task is shuffled.
    """
    masks = (entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask_of(policy))).alias("mask"))
             .agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, rule in enumerate(RULES) if rule in POLICIES[policy]])
    hit = F.col("mask").bitwiseAND(F.col("r.bit")) != 0
    return (masks.withColumn("r", F.explode(rules)).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("n"))),
                            F.lit(0)).alias("only")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its measures, failed rules and the full policy's verdict."""
    entries = ledger(read_documents(spark, data_dir).select("doc_id", "text"))
    return entries.select(
        "doc_id", *[F.col(f"measures.{m}") for m in MEASURES[:3]],
        *[F.col(f"measures.{m}") for m in ("n_dup_lines", "n_repeat_words")],
        (~passes("basic")).alias("base_failed"), passes("full").alias("kept"), "failed")


def keep_passing(docs: DataFrame, policy: str = "full") -> DataFrame:
    """The documents that pass a policy, with the columns they came with."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return ledger(rows).where(passes(policy)).select("row.*")
