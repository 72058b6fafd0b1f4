"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad given its own features, those of the lines around it
and the label of the line before.  Forward and backward passes give every
line's chance of being good; a document's score comes from their average,
weighted by length.  Lines learn from their document's label.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tessera.llm.common import fold_of, read_documents
from tessera.session import ship_package
from tessera.tables import read_table

TRAINING_DOCUMENTS = 2500   # labelled documents to learn from, at most about so many
CHAIN_LINES = 48            # training chains are cut to this length
STEPS = 100
PASS_LINES = 20_000         # lines that go through the passes at a time
THRESHOLD = 0.3
_SIGNS = b"#*$%&|<>!?=_~^{}[]\\/@"
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
LINE_FEATURES = 9


def _share(raw: bytes, of: bytes) -> float:
    return (len(raw) - len(raw.translate(None, of))) / max(len(raw), 1)


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with those of its neighbours, and the lines' weights.

    A text has at least one line, which may be empty.
    """
    lines = (text or "").encode().split(b"\n")
    own, seen = np.zeros((len(lines) + 2, LINE_FEATURES)), set()
    for k, raw in enumerate(lines, 1):
        words = raw.split()
        n = max(len(words), 1)
        own[k] = (min(len(words), 30) / 30, min(len(raw) / n, 30) / 30, 5 * _share(raw, _SIGNS), _share(raw, _UPPER),
                  5 * _share(raw, _DIGITS), 1 - len(set(words)) / n, raw in seen, not words,
                  bool(words) and len(words[-1]) > 0 and words[-1][-1:] in b".!?:;\"')")
        seen.add(raw)
    around = np.hstack([own[1:-1], own[:-2], own[2:], np.ones((len(lines), 1))])
    return around, np.array([len(raw) + 1.0 for raw in lines])


def _chances(good: np.ndarray, step: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains in parallel.

    ``good`` (chains, lines) holds the lines' log-odds, ``step`` the four
    log-weights of label pairs, ``used`` which lines exist.  Returns each
    line's chance of being good and the expected number of each label pair.
    """
    chains, n = good.shape
    own = np.stack([np.ones_like(good), np.exp(np.clip(good, -30, 30))], axis=2)
    own /= own.sum(2, keepdims=True)
    move = np.exp(step)
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0]
    for k in range(1, n):
        ahead[:, k] = (ahead[:, k - 1] @ move) * own[:, k]
        ahead[:, k] /= ahead[:, k].sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for k in range(n - 1, 0, -1):
        after = own[:, k] * back[:, k]
        both = ahead[:, k - 1, :, None] * move * after[:, None]
        pairs += (both / both.sum((1, 2), keepdims=True))[used[:, k]].sum(0)
        step_back = after @ move.T
        step_back /= step_back.sum(1, keepdims=True)
        back[:, k - 1] = np.where(used[:, k, None], step_back, 1.0)
    both = ahead * back
    return both[:, :, 1] / both.sum(2), pairs


class LineModel:
    """Weights of the lines' features and label pairs, and the final scale of the score."""

    def __init__(self):
        self.weights = np.zeros(3 * LINE_FEATURES + 1)
        self.step = np.zeros((2, 2))
        self.scale = (0.0, 0.0)

    def good_shares(self, texts: list[str | None]) -> np.ndarray:
        """Length-weighted average chance of each text's lines being good."""
        odds, lengths = [], []
        for text in texts:
            features, length = line_features(text)
            odds.append(features @ self.weights)
            lengths.append(length)
        shares = np.zeros(len(texts))
        by_length = sorted(range(len(texts)), key=lambda k: len(odds[k]))
        while by_length:
            # Texts of similar length go through the passes together.
            n = len(odds[by_length[-1]])
            part = by_length[-max(1, PASS_LINES // n):]
            del by_length[-len(part):]
            good, weight = np.zeros((len(part), n)), np.zeros((len(part), n))
            for row, k in enumerate(part):
                good[row, :len(odds[k])], weight[row, :len(odds[k])] = odds[k], lengths[k]
            chances, _ = _chances(good, self.step, weight > 0)
            shares[part] = (chances * weight).sum(1) / weight.sum(1)
        return shares

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Chance, from 0 to 1, that each document is good."""
        return 1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * self.good_shares(texts))))

    def fit(self, texts: list[str | None], labels: np.ndarray) -> LineModel:
        """Maximise the likelihood of the lines' labels by gradient ascent with adaptive steps."""
        if len(set(labels)) < 2:
            return self
        chains = [(f[at:at + CHAIN_LINES], y) for t, y in zip(texts, labels)
                  for f in [line_features(t)[0]] for at in range(0, len(f), CHAIN_LINES)]
        n = max(len(f) for f, _ in chains)
        x, used = np.zeros((len(chains), n, len(self.weights)), np.float32), np.zeros((len(chains), n), bool)
        for k, (f, _) in enumerate(chains):
            x[k, :len(f)], used[k, :len(f)] = f, True
        y = np.array([label for _, label in chains])[:, None] * used
        # Of two lines in a row, both have the document's label.
        in_a_row = np.array([(used[:, 1:] & (y[:, 1:] == label)).sum() for label in (0, 1)])
        seen_pairs, total = np.diag(in_a_row.astype(float)), used.sum()
        speed = np.zeros(len(self.weights) + 4)
        memory = np.zeros_like(speed)
        for k in range(1, STEPS + 1):
            chances, pairs = _chances(x @ self.weights, self.step, used)
            error = np.where(used, y - chances, 0)
            gradient = np.concatenate([np.tensordot(error, x, 2) / total - 1e-4 * self.weights,
                                       ((seen_pairs - pairs) / total - 1e-2 * self.step).ravel()])
            speed = 0.9 * speed + 0.1 * gradient
            memory = 0.99 * memory + 0.01 * gradient ** 2
            change = 0.2 * speed / (1 - 0.9 ** k) / (np.sqrt(memory / (1 - 0.99 ** k)) + 1e-8)
            self.weights = self.weights + change[:-4]
            self.step = self.step + change[-4:].reshape(2, 2)
        self._fit_scale(self.good_shares(texts), labels)
        return self

    def _fit_scale(self, shares: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression of the documents' labels on their good share (Newton's method)."""
        x, b = np.stack([np.ones_like(shares), shares], axis=1), np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            slope = x.T @ (labels - p) - 0.1 * b
            b = b + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        self.scale = tuple(b)


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit a model to ``text`` and ``label`` (0 or 1) of about ``most`` documents at most.

    The sample goes by a hash of the text, so a rerun learns the same model.
    With one label only, or no documents, every text scores 0.5.
    """
    known = labelled.where(F.col("label").isin(0, 1))
    share = min(1.0, most / max(known.count(), 1))
    slot = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(1 << 20))
    sample = known.where(slot < int(share * (1 << 20))).orderBy(F.xxhash64("text"), "label").toPandas()
    return LineModel().fit(sample["text"].tolist(), sample["label"].to_numpy(float))


def quality(text: Column, model: LineModel) -> Column:
    """Score of each text under a fitted model; null counts as empty."""
    @pandas_udf(T.DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()), dtype=float)
    return scored(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents of four of five folds."""
    ship_package(spark)
    docs = read_documents(spark, data_dir).select("doc_id", "text", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(docs.where(~F.col("held_out")).join(labels, "doc_id").select("text", "label"))
    return (docs.withColumn("score", quality(F.col("text"), model))
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
