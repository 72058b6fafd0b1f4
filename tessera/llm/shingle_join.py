"""Similarity join on word shingles: which texts share at least 90 % of their distinct shingles.

Shingles are sorted from rare to common.  Two similar sets miss so few of each
other's shingles that the first ones of both, their prefixes, must have some
in common.  A rare shingle is looked up by itself.  Common ones say little
alone, so they are dealt into classes and looked up in pairs of one class; the
prefix is one shingle longer for every class, which makes up for a class in
which only one shingle is shared.

Sets that meet are compared in full.  First each meets only the likeliest
centre of its group.  Sets that are connected by then need no further
comparison with each other, so a large group of copies costs little more than
its size; all other meetings are compared after that, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_documents, stored
from tessera.operators.components import connected_components
from tessera.operators.graph import pairs_within_groups
from tessera.session import ship_package

SHINGLE_WORDS = 3
PERCENT = 90
SLOTS = 1 << 18          # counters that sort shingles from rare to common
COMMON = 32              # sets from which on a shingle is looked up in pairs
CLASS_TOKENS = 8         # shingles of a prefix that fall into one class, on average

_STEP = np.uint64(0x9E3779B97F4A7C17)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; all its words are one if there are fewer."""
    import xxhash
    words = (text or "").encode().lower().split()
    if len(words) < shingle_words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = len(words) - shingle_words + 1
    mixed = hashes[:runs]
    for k in range(1, shingle_words):
        mixed = mixed * _STEP + hashes[k:k + runs]
    return np.unique(mixed)


def slots_of(shingles: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (shingles % np.uint64(SLOTS)).astype(np.int64)


def class_counts(n: int, percent: int) -> set[int]:
    """Into how many classes a set of ``n`` shingles deals them.

    The number depends on the size's order of magnitude.  A set whose smallest
    similar sets are of another one takes that number too.
    """
    bits = {n.bit_length(), (-(-n * percent // 100)).bit_length()}
    return {max(1, (1 << b) * (100 - percent) // (100 * CLASS_TOKENS)) for b in bits}


def prefix(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles, of which a similar but different set must share one, or two of a class."""
    n = len(shingles)
    if n * (100 - percent) < percent:
        return shingles[:0]     # one shingle more or less is too much, so only equal sets are similar
    order = np.lexsort((shingles, counts[slots_of(shingles)]))
    return shingles[order[:n * (100 - percent) // 100 + 1 + max(class_counts(n, percent))]]


def pair_signatures(common: np.ndarray, n: int, percent: int) -> np.ndarray:
    """One hash for every two shingles of the same class among the common ones of a prefix."""
    found = [np.zeros(0, np.uint64)]
    common = np.sort(common)
    for classes in class_counts(n, percent):
        of_class = common % np.uint64(classes)
        order = np.argsort(of_class, kind="stable")
        tokens, of_class = common[order], of_class[order]
        for ahead in range(1, len(tokens)):
            same = of_class[:-ahead] == of_class[ahead:]
            if not same.any():
                break
            found.append((tokens[:-ahead] * _STEP + tokens[ahead:] * _PAIR)[same])
    return np.unique(np.concatenate(found))


def histogram(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of about n / 4 bins, 255 at most."""
    bins = 1 << min(max(4, len(shingles).bit_length() - 2), 12)
    bin_of = (shingles >> np.uint64(52)).astype(np.int64) % bins
    return np.minimum(np.bincount(bin_of, minlength=bins), 255).astype(np.uint8).tobytes()


def parities(shingles: np.ndarray) -> np.ndarray:
    """256 bits that tell whether an odd number of shingles falls into each of as many bins.

    Every shingle that only one of two sets has changes one bit, so the sets
    differ in at least as many shingles as their bits do.
    """
    bins = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % 256, minlength=256)
    return np.packbits((bins & 1).astype(np.uint8)).view(np.int64)


def may_be_similar(a: bytes, b: bytes, total: int, percent: int) -> bool:
    """Whether two histograms allow the similarity; ``total`` is the sum of the sets' sizes."""
    x, y = (np.frombuffer(h, np.uint8).astype(np.int64) for h in (a, b))
    bins = min(len(x), len(y))
    x, y = (np.minimum(v.reshape(-1, bins).sum(axis=0), 255) for v in (x, y))
    both = (total - int(np.abs(x - y).sum())) // 2
    return 100 * both >= percent * (total - both)


def _slot_counts(shingle_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, slots_of(shingle_set(text, shingle_words)), 1)
        slots = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": slots, "n": counts[slots]})
    return run


def _describe(counts: np.ndarray, shingle_words: int, percent: int):
    """Per document: its set's size, digest and histogram, the prefix, and how common its shingles are."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                sets = [shingle_set(t, shingle_words) for t in part["text"]]
                yield part.drop(columns="text").assign(
                    n=[len(s) for s in sets],
                    key=[xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    centre=[int(1000 * np.log2(1 + counts[slots_of(s)]).mean()) if len(s) else 0 for s in sets],
                    bins=[histogram(s) for s in sets],
                    parity=[parities(s) for s in sets],
                    prefix=[prefix(s, counts, percent).view(np.int64) for s in sets])
    return run


def _sign_pairs(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair_signatures(t.astype(np.int64).view(np.uint64), n, percent).view(np.int64)
                     for t, n in zip(batch["common"], batch["n"])]
            yield batch.drop(columns="common").assign(signatures=found)
    return run


def _allowed(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left = [may_be_similar(a, b, total, percent)
                    for a, b, total in zip(batch["a_bins"], batch["b_bins"], batch["total"])]
            yield batch.loc[left, ["src", "dst"]]
    return run


def _similar(shingle_words: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, known = None, None
        for batch in batches:
            links = []
            for a, b in zip(batch["a_text"], batch["b_text"]):
                if a != last:
                    last, known = a, shingle_set(a, shingle_words)
                other = shingle_set(b, shingle_words)
                both = len(np.intersect1d(known, other, assume_unique=True))
                links.append(100 * both >= percent * (len(known) + len(other) - both))
            yield batch.loc[links, ["src", "dst"]]
    return run


def pairs_that_meet(rows: DataFrame, extra: list[str], may_link: Callable[[DataFrame, DataFrame], Column]) -> DataFrame:
    """Pairs of nodes with a common signature that ``may_link`` allows, as ``a_node`` and ``b_node``.

    Similar sets share most of their signatures.  Where both have the same one
    before, in ascending order, they have met there, so the pair is left out.
    It stays at the first signature that both have.
    """
    before = F.lag("signature").over(Window.partitionBy("node").orderBy("signature"))

    def first(a: DataFrame, b: DataFrame) -> Column:
        return may_link(a, b) & ~F.coalesce(a["a_before"] == b["b_before"], F.lit(False))
    return pairs_within_groups(rows.withColumn("before", before), "signature", "node", chunk=1024,
                               extra=["before", *extra], condition=first).select("a_node", "b_node")


class ShingleJoin:
    """Distinct shingle sets of a table of documents and the links between them."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int):
        self.shingle_words, self.percent = shingle_words, percent
        text = F.col(text_col)
        self.texts = docs.select(F.xxhash64(F.lit(0), text).alias("hash0"), F.xxhash64(F.lit(1), text).alias("hash1"),
                                 text.alias("text"))
        slots = (self.texts.select("text").mapInPandas(_slot_counts(shingle_words), "slot int, n long")
                 .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
        counts = np.zeros(SLOTS, np.int64)
        counts[slots["slot"]] = slots["n"]
        id_type = docs.schema[id_col].dataType.simpleString()
        self.documents = stored(
            docs.select(F.col(id_col).alias("id"), F.xxhash64(F.lit(0), text).alias("hash0"),
                        F.xxhash64(F.lit(1), text).alias("hash1"), text.alias("text"))
            .mapInPandas(_describe(counts, shingle_words, percent),
                         f"id {id_type}, hash0 long, hash1 long, n int, key binary, centre int, bins binary, "
                         "parity array<long>, prefix array<long>"), "shingle-join")
        # Equal sets are one node, however many documents have them.
        facts = ["hash0", "hash1", "n", "centre", "bins", "parity", "prefix"]
        self.sets = stored(
            self.documents.where("n > 0").groupBy("key")
            .agg(F.min("id").alias("first_id"), F.any_value(F.struct(*facts)).alias("facts"))
            .select(F.monotonically_increasing_id().alias("node"), "key", "first_id", "facts.*"), "shingle-join")

    def _sized(self, a: Column, b: Column) -> Column:
        return F.least(a, b) * 100 >= F.greatest(a, b) * self.percent

    def meetings(self) -> DataFrame:
        """Rows (signature, node, n, centre) of all signatures that two sets or more have."""
        own = ["node", "n", "centre"]
        tokens = self.sets.select(F.explode("prefix").alias("signature"), *own)
        frequency = tokens.groupBy("signature").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
        shared = stored(tokens.join(frequency, "signature"), "shingle-join")
        pairs = stored(
            shared.where(F.col("sets") >= COMMON).groupBy(*own).agg(F.collect_list("signature").alias("common"))
            .mapInPandas(_sign_pairs(self.percent), "node long, n int, centre int, signatures array<long>")
            .select(F.explode("signatures").alias("signature"), *own), "shingle-join")
        return shared.where(F.col("sets") < COMMON).select("signature", *own).unionByName(pairs)

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (src, dst) of nodes that are similar enough."""
        def facts(side: str, node: str) -> DataFrame:
            return self.sets.select(F.col("node").alias(node), F.col("bins").alias(f"{side}_bins"), F.col("n").alias(f"{side}_n"))
        allowed = stored(
            pairs.join(facts("a", "src"), "src").join(facts("b", "dst"), "dst")
            .select("src", "dst", "a_bins", "b_bins", (F.col("a_n") + F.col("b_n")).alias("total"))
            .mapInPandas(_allowed(self.percent), "src long, dst long"), "shingle-join")
        nodes = allowed.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        wanted = self.sets.join(nodes, "node").select("node", "hash0", "hash1")
        texts = stored(self.texts.join(wanted, ["hash0", "hash1"]).groupBy("node").agg(F.any_value("text").alias("text")),
                       "shingle-join")
        both = (allowed.join(texts.select(F.col("node").alias("dst"), F.col("text").alias("b_text")), "dst")
                .join(texts.select(F.col("node").alias("src"), F.col("text").alias("a_text")), "src"))
        return stored(both.select("src", "dst", "a_text", "b_text")
                      .mapInPandas(_similar(self.shingle_words, self.percent), "src long, dst long"), "shingle-join")

    def components(self) -> DataFrame:
        """Rows (id, component) of the nodes that have links."""
        met = self.meetings()
        centres = met.groupBy("signature").agg(F.max_by(F.struct("node", "n"), F.struct("centre", "node")).alias("to"))
        first = (met.join(centres, "signature")
                 .where((F.col("node") != F.col("to.node")) & self._sized(F.col("n"), F.col("to.n")))
                 .select(F.col("to.node").alias("src"), F.col("node").alias("dst")).distinct())
        links = self.links(first)
        groups = connected_components(links)
        # Whoever meets a set of another group is compared with it, too.
        bits = [f"bits{k}" for k in range(4)]
        nodes = (self.sets.join(groups.withColumnRenamed("id", "node"), "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component"),
                         *[F.col("parity")[k].alias(b) for k, b in enumerate(bits)]))
        grouped = met.select("signature", "node", "n").join(nodes, "node")
        mixed = grouped.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        open_rows = stored(grouped.join(mixed.where("low <> high").select("signature"), "signature"), "shingle-join")

        def may_link(a: DataFrame, b: DataFrame) -> Column:
            unlike = sum(F.bit_count(a[f"a_{k}"].bitwiseXOR(b[f"b_{k}"])) for k in bits)
            return ((a["a_node"] < b["b_node"]) & (a["a_component"] != b["b_component"])
                    & self._sized(a["a_n"], b["b_n"])
                    & (unlike * (100 + self.percent) <= (a["a_n"] + b["b_n"]) * (100 - self.percent)))
        rest = (pairs_that_meet(open_rows, ["n", "component", *bits], may_link)
                .select(F.col("a_node").alias("src"), F.col("b_node").alias("dst")).distinct())
        return connected_components(links.unionByName(self.links(rest)))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                      shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents are linked if ``percent`` (80 to 100) of their union of
    distinct shingles is in both.  A text of fewer words than a shingle has is
    one shingle; one without words, null included, is linked with nothing.
    Repeated rows are documents of their own, linked like other copies.  A
    null id never names a component unless all its ids are null.  An empty
    table gives no rows.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    ship_package(docs.sparkSession)
    join = ShingleJoin(docs, id_col, text_col, shingle_words, percent)
    named = (join.sets.select("node", "key", "first_id")
             .join(join.components().withColumnRenamed("id", "node"), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("key", "component_id")
    return (join.documents.select("id", "n", "key").join(labels, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and the component of texts that are at least 90 % alike."""
    return similar_documents(read_documents(spark, data_dir))
