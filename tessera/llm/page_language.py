"""Language of web pages by fusing several kinds of evidence with Bayes' rule.

For each language, a page's posterior multiplies
- the likelihood of its visible text under letter-trigram counts,
- the chance of the language its markup declares, given how often such
  declarations agree with the text across all pages,
- a prior from the other pages of its host, smoothed towards the prior of the
  host's address suffix, and that towards all pages.

Every table of counts is a grouped aggregation, so a host with a third of all
pages costs one small row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tessera.llm.common import read_documents, stored
from tessera.session import ship_package
from tessera.tables import read_table

SLOTS = 1 << 15          # letter trigrams are counted by hash
SMOOTHING = 20.0         # pages' worth of the wider prior in each narrower one
TEXT_TRUST = 0.2         # weight of a trigram: neighbours share letters
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def trigram_slots(text: str | None) -> np.ndarray:
    """Hash slots of the letter trigrams of a text, words padded with blanks."""
    letters = "".join(c if c.isalpha() else " " for c in (text or "").lower())
    codes = np.array([*map(ord, f" {' '.join(letters.split())} ")], np.int64)
    return (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * 2654435761 % (1 << 32) >> 17


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, language in zip(batch["text"], batch["lang"]):
            total = counts.setdefault(language, np.zeros(SLOTS, np.int64))
            total += np.bincount(trigram_slots(text), minlength=SLOTS)
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": language, "slot": used, "n": total[used]})


def trigram_model(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and, for each, the log probability of every slot, from ``text`` and ``lang``."""
    named = texts.where(F.col("lang").isNotNull() & (F.col("lang") != "")).select("text", F.lower("lang").alias("lang"))
    languages = sorted(r["lang"] for r in named.select("lang").distinct().collect())
    counts = (named.mapInPandas(_count_trigrams, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((len(languages), SLOTS), 0.5)
    for language, part in counts.groupby("lang"):
        table[languages.index(language), part["slot"]] += part["n"]
    return languages, np.log(table / table.sum(1, keepdims=True))


def _normal(logs: Column) -> Column:
    """Probabilities from unnormalised logarithms."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda s, y: s + y))


def _times_log(logs: Column, chances: Column) -> Column:
    return F.zip_with(logs, chances, lambda x, p: x + F.log(p))


def _soft_counts(name: str, n: int) -> list[Column]:
    return [F.array(*[F.sum(F.col("belief")[k]) for k in range(n)]).alias(name)]


def _smoothed(counts: Column, wider: Column) -> Column:
    total = F.aggregate(counts, F.lit(SMOOTHING), lambda s, x: s + x)
    return F.zip_with(counts, wider, lambda c, p: (F.greatest(c, F.lit(0.0)) + SMOOTHING * p) / total)


def page_evidence(pages: DataFrame, languages: list[str], model: np.ndarray, *keep: str) -> DataFrame:
    """Host, suffix and declared language of each page, and ``text_logs``, its text's log-likelihoods."""
    sent = pages.sparkSession.sparkContext.broadcast(model)

    @pandas_udf(T.ArrayType(T.DoubleType()))
    def text_logs(texts: pd.Series) -> pd.Series:
        return pd.Series([(TEXT_TRUST * sent.value[:, trigram_slots(unescape(t or ""))].sum(1)).tolist() for t in texts])
    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    return pages.select(*keep, F.coalesce(host, F.lit("")).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"),
                        text_logs(F.regexp_replace("html", HIDDEN, " ")).alias("text_logs")) \
        .withColumn("suffix", F.substring_index("host", ".", -1))


def identify(pages: DataFrame, training: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` of ``pages`` (url, html) with ``language``, its ``probability`` and the evidence.

    A page without text, declaration or host is judged by what remains.
    A missing declaration says nothing; unknown languages as evidence like known ones.  Repeated
    pages are judged each.  Without training texts the language is null.
    """
    ship_package(pages.sparkSession)
    languages, model = trigram_model(training)
    n = len(languages)
    if not n:
        return pages.select(*keep, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    seen = stored(page_evidence(pages, languages, model, *keep).withColumn("belief", _normal(F.col("text_logs"))), "page-language")
    even = F.array(*[F.lit(1.0 / n)] * n)
    overall = _smoothed(F.col("all_counts"), even)
    everything = seen.agg(*_soft_counts("all_counts", n)).where("all_counts[0] is not null").select(overall.alias("overall"))
    shares = everything.first()
    if shares is None:
        return seen.select(*keep, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    base = F.array(*[F.lit(float(x)) for x in shares["overall"]])
    suffixes = seen.groupBy("suffix").agg(*_soft_counts("counts", n)).select("suffix", _smoothed(F.col("counts"), base).alias("suffix_prior"))
    hosts = seen.groupBy("host", "suffix").agg(*_soft_counts("host_counts", n)).join(suffixes, "suffix").drop("suffix")
    # Chance of a declaration given the language: how often the two meet, over how often the language occurs.
    declarations = (seen.groupBy("declared").agg(*_soft_counts("counts", n))
                    .select("declared", F.when(F.col("declared") == "", F.array(*[F.lit(1.0)] * n)).otherwise(
                        F.zip_with("counts", base, lambda c, p: (c + 0.01) / p)).alias("agreement")))
    joined = seen.join(hosts, "host").join(declarations, "declared")
    others = F.zip_with("host_counts", "belief", lambda c, own: c - own)
    # Pages without a host have nothing in common.
    prior = F.when(F.col("host") == "", base).otherwise(_smoothed(others, F.col("suffix_prior")))
    logs = _times_log(_times_log(F.col("text_logs"), prior), F.col("agreement"))
    chances = joined.withColumn("chances", _normal(logs)).withColumn("probability", F.array_max("chances"))
    names = F.array(*map(F.lit, languages))
    return chances.select(*keep, F.element_at(names, F.array_position("chances", F.col("probability")).cast("int")).alias("language"),
                          "probability", F.nullif("declared", F.lit("")).alias("declared"), F.nullif("host", F.lit("")).alias("host"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every stored web page, with text counts learned from the labelled documents."""
    training = read_documents(spark, data_dir).select("text", "lang")
    return identify(read_table(spark, data_dir, "pages"), training, "page_id")
