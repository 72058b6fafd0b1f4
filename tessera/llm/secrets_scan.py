"""Secrets in texts: known formats, and tokens that look random.

Known formats are found by pattern.  Other long tokens take a battery of
randomness tests over the alphabet their characters suggest: chi-squared
uniformity, runs above and below the middle, and lag-1 serial correlation.  A
token's score is its smallest p-value: random keys score high, writing low.

Short tokens give the tests little power, so the bar depends on the length.
Every token brings a decoy, the same number of letters from the ordinary words
around it, so that lists of keys do not serve as each other's decoys.  In each class of alphabet and length the lowest score is taken at which
passing decoys are at most ``false_share`` of the passing tokens.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tessera.llm.common import count_of_kind, read_documents, spans_text, stored
from tessera.session import ship_package

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
NOT_TOKEN = re.compile(r"[^A-Za-z0-9+/_-]+")

# Alphabets a token may be written in, smallest first.
ALPHABETS = ("0123456789", "0123456789abcdef", "0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789",
             *("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789" + signs for signs in ("", "+/", "-_", "+/_-")))
_INDEX = [{c: k for k, c in enumerate(a)} for a in ALPHABETS]
LENGTHS = (24, 28, 32, 40, 48, 64, 96)    # upper ends of the length classes
SCORE_STEPS = 20         # half a bit of the p-value each: one random key in 250 is below them


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity(codes: np.ndarray, letters: int) -> float:
    """p-value of the chi-squared test of equally frequent letters (Wilson-Hilferty)."""
    n, free = len(codes), letters - 1
    statistic = letters / n * float((np.bincount(codes, minlength=letters) ** 2).sum()) - n
    z = ((statistic / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    return 0.5 * math.erfc(z / math.sqrt(2))


def runs(codes: np.ndarray, letters: int) -> float:
    """p-value of the number of runs above and below the middle of the alphabet."""
    high = codes >= letters / 2
    above, n = int(high.sum()), len(codes)
    if above in (0, n):
        return 0.0
    expected = 2 * above * (n - above) / n + 1
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    return _two_sided((1 + int((high[1:] != high[:-1]).sum()) - expected) / spread)


def serial_correlation(codes: np.ndarray) -> float:
    """p-value of the correlation between neighbouring letters."""
    around = codes - codes.mean()
    total = float(around @ around)
    return _two_sided(float(around[1:] @ around[:-1]) / total * math.sqrt(len(codes))) if total else 0.0


def alphabet_of(token: str) -> int:
    """The smallest alphabet that has all characters of a token."""
    used = set(token)
    return next(k for k, index in enumerate(_INDEX) if used <= index.keys())


def randomness(token: str, alphabet: int) -> int:
    """Score of a token on a logarithmic scale of p-values; 0 if it isn't written in the alphabet."""
    index, letters = _INDEX[alphabet], len(ALPHABETS[alphabet])
    if not set(token) <= index.keys():
        return 0
    codes = np.array([index[c] for c in token])
    chance = min(uniformity(codes, letters), runs(codes, letters), serial_correlation(codes))
    return max(SCORE_STEPS - 1 + math.floor(2 * math.log2(chance)), 0) if chance > 0 else 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known formats, in that order; matches of a kind don't overlap."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _decoys(text: str, known: list[tuple[int, int, int]], tokens: list[re.Match]) -> list[str]:
    """For each token as many letters of the text's ordinary words, each from another place; '' if there are too few."""
    pieces, at = [], 0
    for start, end in sorted([(s, e) for s, _, e in known] + [m.span() for m in tokens]):
        pieces.append(text[at:max(start, at)])
        at = max(at, end)
    writing, at, found = NOT_TOKEN.sub("", " ".join([*pieces, text[at:]])), 0, []
    for m in tokens:
        size = len(m[0])
        at = at if at + size <= len(writing) else 0
        found.append(writing[at:at + size] if size <= len(writing) else "")
        at += size
    return found


def _scan(text: str | None) -> tuple[list, list]:
    text = text or ""
    known, scored = known_spans(text), []
    tokens = [*TOKEN.finditer(text)]
    for m, writing in zip(tokens, _decoys(text, known, tokens) if tokens else []):
        if any(start < m.end() and m.start() < end for start, _, end in known):
            continue
        alphabet = alphabet_of(m[0])
        group = alphabet * (len(LENGTHS) + 1) + sum(len(m[0]) > most for most in LENGTHS)
        scored.append((m.start(), m.end(), group, randomness(m[0], alphabet), randomness(writing, alphabet) if writing else 0))
    return known, scored


def _fields(*names: str) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in names]))


@pandas_udf(T.StructType([T.StructField("known", _fields("start", "rank", "end")),
                          T.StructField("tokens", _fields("start", "end", "group", "score", "decoy"))]))
def _scanned(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_scan(t) for t in texts], columns=["known", "tokens"])


def score_bars(scanned: DataFrame, false_share: float) -> dict[int, int]:
    """The lowest passing score of each class that has one.

    Tokens and decoys are counted by class and score; the counts have a fixed
    number of cells whatever the size of the corpus.
    """
    def counted(group: str, score: str, tokens: int) -> Column:
        return F.struct(F.col(group).alias("group"), F.col(score).alias("score"),
                        F.lit(tokens).alias("token"), F.lit(1 - tokens).alias("decoy"))
    each = scanned.select(F.explode("scan.tokens").alias("t")).select("t.*")
    counts = (each.select(F.explode(F.array(counted("group", "score", 1), counted("group", "decoy", 0))))
              .select("col.*").groupBy("group", "score")
              .agg(F.sum("token").alias("tokens"), F.sum("decoy").alias("decoys")).collect())
    bars = {}
    for group in {r["group"] for r in counts}:
        tokens = decoys = 0
        for r in sorted((r for r in counts if r["group"] == group), key=lambda r: -r["score"]):
            tokens, decoys = tokens + r["tokens"], decoys + r["decoys"]
            if tokens and decoys <= false_share * tokens:
                bars[group] = r["score"]
    return bars


def find_secrets(docs: DataFrame, *keep: str, text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``known`` and ``spans``: arrays of (start, rank, end, kind).

    Positions are code points, ends exclusive.  Null and empty texts have no
    spans; repeated rows are scanned each.  A random-looking token that
    touches a known format is not reported again.
    """
    ship_package(docs.sparkSession)
    scanned = stored(docs.select(*keep, _scanned(F.col(text_col)).alias("scan")), "secrets")
    bars = score_bars(scanned, false_share)
    bar = F.create_map(*[F.lit(x) for pair in bars.items() for x in pair]) if bars else None

    def named(start: Column, rank: Column, end: Column) -> Column:
        kind = F.element_at(F.array(*map(F.lit, KINDS)), (rank + 1).cast("int"))
        return F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), kind.alias("kind"))
    known = F.transform("scan.known", lambda s: named(s["start"], s["rank"], s["end"]))
    found = F.transform(
        F.filter("scan.tokens", lambda t: F.coalesce(t["score"] >= bar[t["group"]], F.lit(False)) if bars else F.lit(False)),
        lambda t: named(t["start"], F.lit(3).cast("long"), t["end"]))
    return scanned.select(*keep, known.alias("known"), F.array_sort(F.concat(known, found)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, and all spans as text."""
    found = find_secrets(read_documents(spark, data_dir), "doc_id")
    counts = [count_of_kind("known", k).alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
