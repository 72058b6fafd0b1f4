"""Document fingerprints as homomorphic multiset hashes of paragraphs.

Every paragraph is hashed to a wide vector and a text's fingerprint is the sum
of its paragraphs' vectors, each lane modulo a power of two.  The order of
paragraphs does not matter, and a paragraph is inserted or deleted by adding
or subtracting its vector, without reading the rest of the text.

The vector has two parts.  Four exact lanes sum hashes of the whole paragraph
modulo 2^32: equal multisets, and with overwhelming probability only those,
agree in them.  512 likeness lanes sum signs hashed from the paragraph's
phrases, each in the lane its hash picks: the cosine of two texts' likeness
lanes estimates how many phrases they share.  Lanes at zero are not stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_documents, stored
from tessera.operators.frames import global_position

LANES = 512
STRIDE = 1 << 40
# A phrase ends after punctuation, after a word of nine letters or one that ends in g, x, y, é, й or я, and,
# in scripts without blanks, after a few letters of the Thai and Japanese alphabets and every other 64 Chinese characters.
UNSPACED = "\u0E01-\u0E07\u306E-\u3072\u30F3\u30FC" + "".join(f"{chr(k)}-{chr(k + 63)}" for k in range(0x4E00, 0x9F80, 128))
PHRASE_END = r"[ \t]+(?<=[\p{L}]{9}[ \t]|[\p{Punct}gxyéйя][ \t])"
UNSPACED_END = rf"(?<=[{UNSPACED}])"
EXACT = ("exact0", "exact1", "exact2", "exact3")


def phrases(paragraph: Column) -> Column:
    """The phrases of a paragraph.  Only one with letters from Thai to Chinese is searched for ends without blanks."""
    return (F.when(paragraph.rlike("[\u0E01-\u9FFF]"), F.split(paragraph, f"{PHRASE_END}|{UNSPACED_END}", -1))
            .otherwise(F.split(paragraph, PHRASE_END, -1)))


def fingerprints(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys``, ``exact`` and ``likeness`` of each text; keys are unique, texts not null.

    ``exact`` holds the four exact lanes, ``likeness`` the likeness lanes that
    are not zero, by lane: the lane's number times 2^40 plus its signed value.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(text_col, "\n", -1)).alias("paragraph"))
    hashed = paragraphs.select(*keys, F.xxhash64(F.lit(0), "paragraph").alias("h0"), F.xxhash64(F.lit(1), "paragraph").alias("h1"),
                               F.posexplode(phrases(F.col("paragraph"))).alias("at", "phrase"))
    picked = hashed.withColumn("p", F.xxhash64(F.lit(2), "phrase"))
    # A paragraph's own hashes count once, with its first phrase.
    halves = [half for h in ("h0", "h1") for half in (F.shiftrightunsigned(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    lanes = (picked.groupBy(*keys, F.pmod("p", F.lit(LANES)).cast("int").alias("lane"))
             .agg(F.sum(F.when(F.shiftright("p", 40).bitwiseAND(F.lit(1)) == 0, 1).otherwise(-1)).alias("value"),
                  *[F.sum(F.when(F.col("at") == 0, half).otherwise(F.lit(0))).alias(name) for name, half in zip(EXACT, halves)]))
    return (lanes.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.when(F.col("value") != 0, F.col("lane") * STRIDE + F.col("value")))).alias("likeness"),
                 *[F.pmod(F.sum(name), F.lit(1 << 32)).alias(name) for name in EXACT])
            .select(*keys, F.array(*EXACT).alias("exact"), "likeness"))


def as_text(exact: Column, likeness: Column) -> Column:
    """The fingerprint as text: the exact lanes, then the stored likeness lanes."""
    return F.translate(F.concat_ws(";", exact.cast("string"), likeness.cast("string")), "[] ", "")


def _lane(stored_lane: Column) -> Column:
    return F.shiftright(stored_lane + STRIDE // 2, 40)


def _value(stored_lane: Column) -> Column:
    return stored_lane - _lane(stored_lane) * STRIDE


def _dense(likeness: Column) -> Column:
    """All lanes' values in order, the lanes at zero filled in."""
    before = F.concat(F.array(F.lit(-1).cast("long")), F.transform(likeness, _lane))
    filled = F.zip_with(likeness, F.slice(before, F.lit(1), F.size(likeness)), lambda x, last: F.concat(
        F.array_repeat(F.lit(0).cast("long"), (_lane(x) - last - 1).cast("int")), F.array(_value(x))))
    return F.flatten(filled)


def likeness(a: str, b: str) -> Column:
    """Share of phrases two fingerprints (struct columns) have in common, 0 to 1.

    The cosine of their likeness lanes, with a standard error of about 0.04;
    exactly 1 for equal fingerprints.
    """
    va, vb = F.col(f"{a}.likeness"), F.col(f"{b}.likeness")
    shared = F.aggregate(F.zip_with(_dense(va), _dense(vb), lambda x, y: F.coalesce(x * y, F.lit(0))),
                         F.lit(0.0), lambda s, x: s + x)
    squares = [F.aggregate(v, F.lit(0.0), lambda s, x: s + _value(x) * _value(x)) for v in (va, vb)]
    cosine = shared / F.sqrt(F.greatest(squares[0] * squares[1], F.lit(1.0)))
    same = (F.col(f"{a}.exact") == F.col(f"{b}.exact")) & (va == vb)
    return F.when(same, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that tells rows apart unless they agree in id and text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.lit(0)).alias("key"),
                       F.xxhash64("doc_id", text).alias("hash"))


def _ring(keyed: DataFrame) -> DataFrame:
    """Each distinct row with the next one in descending id order; the last is followed by the first."""
    rows = keyed.select("doc_id", "key", "hash", F.char_length("text").cast("long").alias("n_chars"))
    order = F.struct(F.col("doc_id").isNull().alias("a"), F.bitwise_not("doc_id").alias("b"), F.col("hash").alias("c"))
    distinct = rows.groupBy("doc_id", "key", "hash", "n_chars").agg(F.count(F.lit(1)).alias("copies"))
    placed = global_position(distinct.withColumn("order", order), "order").drop("order")
    following = placed.select(F.col("key").alias("next_key"), F.col("hash").alias("next_hash"),
                              F.pmod(F.col("position") - 1, F.col("total")).alias("position"))
    return stored(placed.join(following, "position").drop("position", "total"), "fingerprints")


def edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's last half gives way to the beginning of the next document, in
    descending order of ids (null last), the first following the last.  Null
    texts are empty.  Rows equal in id and text count once in that order and
    each get the same result.
    """
    keyed = _keyed(read_documents(spark, data_dir))
    ring = _ring(keyed)
    texts = keyed.groupBy("key", "hash").agg(F.first("text").alias("text"))
    cut = F.floor(F.col("n_chars") / 2).cast("int")
    heads = (texts.withColumnsRenamed({"key": "next_key", "hash": "next_hash"})
             .join(ring, ["next_key", "next_hash"])
             .select("key", "hash", cut.alias("cut"), F.col("text").substr(F.lit(1), cut).alias("head")))
    edited = (texts.join(heads, ["key", "hash"])
              .withColumn("edited", F.concat(F.col("text").substr(F.lit(1), F.char_length("text") - F.col("cut")), "head"))
              .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)))
    both = edited.select("key", "hash", "edited_sha256", F.posexplode(F.array("text", "edited")).alias("side", "text"))
    marks = stored(fingerprints(both, ["key", "hash", "edited_sha256", "side"], "text"), "fingerprints")

    def side(n: int, name: str) -> DataFrame:
        return marks.where(F.col("side") == n).select(
            "key", "hash", *["edited_sha256"] * n, F.struct("exact", "likeness").alias(name))
    next_one = side(0, "next").withColumnsRenamed({"key": "next_key", "hash": "next_hash"})
    joined = (ring.join(side(0, "own"), ["key", "hash"]).join(side(1, "edit"), ["key", "hash"])
              .join(next_one, ["next_key", "next_hash"]))
    result = joined.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own.exact"), F.col("own.likeness")).alias("fingerprint"),
        as_text(F.col("edit.exact"), F.col("edit.likeness")).alias("edited_fingerprint"),
        likeness("own", "edit").alias("near_edited"), likeness("own", "next").alias("near_next"), "copies")
    return result.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "copy")
