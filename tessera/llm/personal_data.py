"""Personal data in texts: known formats, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are found by format.
They then serve as seeds: the word before an identifier, with the signs after
it, is a pattern, patterns and identifiers form a graph, and both sides are
scored in turn until nothing new is found.  A pattern is
trusted if most of its occurrences in the whole corpus precede known
identifiers; whatever looks like an identifier after a trusted pattern becomes
known, wherever it occurs, and may support further patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import count_of_kind, read_documents, spans_text, stored

KINDS = ("email", "ip", "card", "phone", "found")

# Possessive loops and look-behinds start a match only where a run of its
# characters starts, so long runs without a match cost linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# What may be an identifier of a format not known: a number with up to four letters before it.
IDENTIFIER = r"(?<![A-Za-z0-9])[A-Za-z]{0,4}+-?[0-9]{3,}+(?:[-./]?[A-Za-z0-9]++)*+"
IDENTIFIER_DIGITS = 6
# A word with the signs that follow it; + stands alone, as phone numbers start with it.
LETTER, SIGN = r"[\p{L}\p{M}\p{N}]", r"[^\p{L}\p{M}\p{N}+\x20\x09-\x0D]"
PIECE = rf"{LETTER}*+{SIGN}++|{LETTER}++|\+"
# The piece before a match, all read backwards from the first character of the match.  Letters that run into it are none.
BEFORE = rf"(?s)^.[\x20\x09-\x0D]*+({SIGN}++{LETTER}*+|(?:(?<=[\x20\x09-\x0D])|(?<=^\+)){LETTER}++|\+)"
BLOCK = 256              # matches of a text that are worked on together

PATTERN_VALUES = 3       # different known identifiers that must follow a pattern
PATTERN_SHARE = 0.5      # share of a pattern's occurrences that known identifiers follow
WORD_SLOTS = 1 << 16
SPANS = "array<struct<rank:int,start:bigint,end:bigint,value:string,before:string>>"


def in_blocks(items: Column) -> Column:
    """The items of an array that is not empty, in arrays of ``BLOCK``.

    Building a result item by item copies it each time; in blocks, texts with
    very many matches stay fast.
    """
    cut = F.transform(F.array(items), lambda whole: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / BLOCK).cast("int")),
        lambda k: F.slice(whole, k * BLOCK + 1, F.lit(BLOCK))))
    return F.element_at(cut, 1)


def matches(text: Column, pattern: str, rank: int) -> Column:
    """Array of (rank, start, end, value, before) of the pattern's matches, in order.

    Positions are code points, ends exclusive.  They add up from the lengths
    of the matches and of the pieces between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(SPANS)
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("between"), found.alias("value"),
                          F.concat(F.array(F.lit("")), F.slice(found, F.lit(1), F.size(found) - 1)).alias("last"))

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.char_length(piece["between"])
        end = start + F.char_length(piece["value"])
        context = F.reverse(F.concat(piece["last"], piece["between"], F.left(piece["value"], F.lit(1))))
        before = F.lower(F.reverse(F.regexp_extract(context, BEFORE, 1)))
        span = F.struct(F.lit(rank).alias("rank"), start.alias("start"), end.alias("end"),
                        piece["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["rank"].alias("rank"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end"),
            s["value"].alias("value"), s["before"].alias("before")))
    zero = F.lit(0).cast("long").alias("at")
    blocks = F.transform(in_blocks(pieces), lambda block: F.aggregate(block, F.struct(zero, none.alias("spans")), add))
    joined = F.aggregate(
        blocks, F.struct(zero, F.array().cast(f"array<{SPANS}>").alias("blocks")),
        lambda s, block: F.struct((s["at"] + block["at"]).alias("at"),
                                  F.concat(s["blocks"], F.array(moved(block["spans"], s["at"]))).alias("blocks")),
        lambda s: F.flatten(s["blocks"]))
    return F.when(F.size(found) > 0, joined).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _n_digits(span: Column, least: int, most: int) -> Column:
    return F.length(_digits(span["value"])).between(least, most)


def known_formats(text: Column) -> Column:
    """Spans of the four known formats, by kind, then start."""
    none = F.array().cast(SPANS)

    def holding(sign: str, spans: Column) -> Column:
        return F.when(F.contains(text, F.lit(sign)), spans).otherwise(none)
    emails = holding("@", matches(text, EMAIL, 0))
    addresses = F.filter(matches(text, IP, 1), lambda s: F.forall(
        F.split(s["value"], r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]?[0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")))
    cards = F.filter(matches(text, CARD, 2), lambda s: _n_digits(s, 13, 19) & F.call_function("luhn_check", _digits(s["value"])))
    phones = F.filter(holding("+", matches(text, PHONE, 3)), lambda s: _n_digits(s, 9, 15))
    return F.concat(emails, addresses, cards, phones)


def marked(docs: DataFrame, *keep: str, text_col: str = "text") -> DataFrame:
    """``keep`` with ``known`` spans, other ``candidates`` and a ``row`` number, stored once."""
    text = F.coalesce(text_col, F.lit(""))
    spans = docs.select(*keep, text.alias("__text"), known_formats(text).alias("known"))
    others = F.filter(matches(F.col("__text"), IDENTIFIER, len(KINDS) - 1), lambda c: (
        _n_digits(c, IDENTIFIER_DIGITS, 1 << 30)
        & ~F.exists("known", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))))
    return stored(spans.select(*keep, "known", others.alias("candidates"),
                               F.monotonically_increasing_id().alias("row")), "personal-data")


def pattern_counts(texts: DataFrame, uses: DataFrame, text_col: str = "text") -> DataFrame:
    """``before`` and ``total``: how often each possible pattern occurs in the corpus, whatever follows it.

    Signs and words inside identifiers are not places where one may follow.

    Words are first held against the patterns' hash slots, of which there is
    a fixed number, so that only few of them are shuffled.
    """
    def slot(word: str) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(WORD_SLOTS)).alias("slot")
    possible = (uses.where("before <> ''").groupBy("before")
                .agg(F.count_distinct("value").alias("values")).where(F.col("values") >= PATTERN_VALUES))
    slots = possible.select(slot("before")).distinct()
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(PIECE), F.lit(0))).alias("before"))
    counts = (words.withColumn("slot", slot("before")).join(F.broadcast(slots), "slot", "left_semi")
              .groupBy("before").agg(F.count(F.lit(1)).alias("total")))
    pieces = F.regexp_extract_all(F.lower("value"), F.lit(PIECE), F.lit(0))
    inside = (uses.select(F.explode(F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(0)))).alias("before"))
              .groupBy("before").agg(F.count(F.lit(1)).alias("inside")))
    return (counts.join(possible.select("before"), "before", "left_semi").join(inside, "before", "left")
            .select("before", (F.col("total") - F.coalesce("inside", F.lit(0))).alias("total")))


def discovered(marks: DataFrame, texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` and its ``found`` spans: candidates that trusted patterns lead to."""
    uses = stored(marks.select("row", F.explode(F.concat("known", "candidates")).alias("s")).select("row", "s.*"),
                  "personal-data")
    totals = stored(pattern_counts(texts, uses, text_col), "personal-data")
    known = stored(uses.where(F.col("rank") < len(KINDS) - 1).select("value").distinct(), "personal-data")
    before, now = -1, known.count()
    while now > before:
        trusted = (uses.join(known, "value", "left_semi").groupBy("before")
                   .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("value").alias("values"))
                   .join(totals, "before")
                   .where((F.col("values") >= PATTERN_VALUES) & (F.col("hits") >= PATTERN_SHARE * F.col("total"))))
        led_to = uses.join(trusted, "before", "left_semi").select("value")
        known = stored(known.unionByName(led_to).distinct(), "personal-data")
        before, now = now, known.count()
    return (uses.where(F.col("rank") == len(KINDS) - 1).join(known, "value", "left_semi")
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "start", "end", "value", "before"))).alias("found")))


def _named(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.transform(spans, lambda s: F.struct(
        F.element_at(kinds, s["rank"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame, *keep: str, text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with ``known`` and ``spans``: arrays of (kind, start, end).

    ``known`` has the four formats, ``spans`` also what context revealed.
    Null and empty texts have none; repeated rows are searched each.
    """
    marks = marked(docs, *keep, text_col=text_col)
    joined = marks.join(discovered(marks, docs, text_col), "row", "left")
    everything = F.concat("known", F.coalesce("found", F.slice("known", 1, 0)))
    return (joined.withColumn("everything", everything)
            .select(*keep, _named("known").alias("known"), _named("everything").alias("spans")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by known format, and all spans as text."""
    found = find_personal_data(read_documents(spark, data_dir), "doc_id")
    counts = [count_of_kind("known", k).alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans merge."""
    def state(at: Column, out: Column, *rest: Column) -> Column:
        return F.struct(at.cast("long").alias("at"), out.alias("out"), *[r.alias("rest") for r in rest])

    def cut(string: Column, start: Column, end: Column) -> Column:
        return F.substr(string, (start + 1).cast("int"), (end - start).cast("int"))

    def replace(so_far: Column, block: Column) -> Column:
        """Goes on from ``at``, where ``rest`` starts, to the end of the block's last span."""
        base = so_far["at"]
        end = F.greatest(base, block["last"])
        here = F.substr(so_far["rest"], F.lit(1), (end - base).cast("int"))
        # Bound to a name, so that the block's text is cut out once and not for every span.
        done = F.element_at(F.transform(F.array(here), lambda part: F.aggregate(
            block["spans"], state(base, F.lit("")), lambda inner, s: F.when(
                s["start"] >= inner["at"],
                state(s["end"], F.concat(inner["out"], cut(part, inner["at"] - base, s["start"] - base), F.lit("<"), s["kind"], F.lit(">"))))
            .otherwise(state(F.greatest(inner["at"], s["end"]), inner["out"])))), 1)
        return state(end, F.concat(so_far["out"], done["out"]), F.substr(so_far["rest"], (end - base + 1).cast("int")))
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    blocks = F.transform(in_blocks(by_start), lambda block: F.struct(
        block.alias("spans"), F.array_max(F.transform(block, lambda s: s["end"])).alias("last")))
    whole = F.aggregate(blocks, state(F.lit(0), F.lit(""), text), replace, lambda s: F.concat(s["out"], s["rest"]))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind; all rows and columns stay.

    Spans depend on the text alone, so what context revealed is kept by a hash
    of the text and whole documents are neither stored nor shuffled more than once.
    """
    key = [F.xxhash64(F.lit(seed), text_col).alias(f"key{seed}") for seed in (0, 1)]
    marks = marked(docs.select(text_col, *key), "key0", "key1", text_col=text_col)
    found = (marks.select("row", "key0", "key1").join(discovered(marks, docs, text_col), "row")
             .groupBy("key0", "key1").agg(F.first("found").alias("found")))
    rows = docs.select(F.struct(*docs.columns).alias("document"), *key).join(found, ["key0", "key1"], "left")
    text = F.col(f"document.{text_col}")
    known = known_formats(F.coalesce(text, F.lit("")))
    spanned = rows.withColumn("spans", F.concat(known, F.coalesce("found", F.slice(known, 1, 0))))
    return (spanned.select("document", _named("spans").alias("spans"))
            .select(F.col("document").withField(text_col, redacted(text, F.col("spans"))).alias("document"))
            .select("document.*"))
