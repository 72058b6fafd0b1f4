"""Settling one language per search entity.

Search hits come from a search API; an *entity* is a repository
(``full_name``) or a user (``login``).  Hits of one entity may carry different
detected or final languages; these operators normalise sentinels, apply the
ordered language rules, harmonise entities, find conflicts, build the review
queue and apply reviewer decisions.  Per-entity facts are computed with
grouped aggregates (partial aggregation before the shuffle) and joined back,
so an entity holding a large share of all hits never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.language import with_detected_language
from tessera.functions.text import (
    list_to_label, nan_to_null, none_to_null, settle_label, clean_search_query,
    parse_query_time)
from tessera.operators.frames import (
    count_distinct_with_null, current_decisions, first_non_null, global_position,
    keep_first, keyed_update, pick_row)
from tessera.session import cut_lineage

# Detected codes accepted as final as they stand (rule 1 of the ordered rules).
ACCEPTED_CODES = ["en", "ny", "ha", "ig", "lb", "mg", "sm", "sn", "st", "tl", "yo"]

LANGUAGE_COLUMNS = ["natural_language", "detected_language", "finalized_language"]

# Pattern of a known-bad query whose hits need their query repaired.
BAD_QUERY = 'q="Humanities"'
REPAIR_SOURCE = "Digital Humanities"


def sentinel_to_null(df: DataFrame) -> DataFrame:
    """'None' language cells and NaN confidences become null, cell by cell."""
    fixes = {c: none_to_null(c) for c in LANGUAGE_COLUMNS if c in df.columns}
    if "detected_language_confidence" in df.columns:
        fixes["detected_language_confidence"] = nan_to_null("detected_language_confidence")
    return df.withColumns(fixes)


def language_rule(natural: Column, detected: Column,
                  accepted: Sequence[str] = ACCEPTED_CODES) -> Column:
    """The first of the five ordered rules that holds, else null."""
    n, d = natural, detected
    return (F.when(d.isin(*accepted), d)
            .when(n == d, d)
            .when(d.contains("zh") & (n == "zh"), d)
            .when(n.contains("fr") & d.contains("fr"), F.lit("fr"))
            .when(n == "xh, zu", d))


def finalize_language(df: DataFrame, *, final: str = "finalized_language") -> DataFrame:
    """Fill a missing final language by the ordered rules; settled values stay."""
    rule = language_rule(F.col("natural_language"), F.col("detected_language"))
    return df.withColumn(final, F.coalesce(F.col(final), rule))


def accept_listed_codes(df: DataFrame, accepted: Sequence[str] = ACCEPTED_CODES) -> DataFrame:
    """Rule 1 alone: an unsettled hit detected as a listed code takes that code."""
    d = F.col("detected_language")
    return df.withColumn("finalized_language",
                         F.coalesce(F.col("finalized_language"), F.when(d.isin(*accepted), d)))


def weak_evidence_flags(df: DataFrame, text_col: str = "description") -> DataFrame:
    """Flag unsettled hits with weak evidence (the final language is untouched)."""
    open_ = F.col("finalized_language").isNull()
    conf = F.col("detected_language_confidence")
    text = F.col(text_col)
    return df.withColumns({
        "low_confidence": open_ & F.coalesce(conf < 0.5, F.lit(False)),
        "short_text": open_ & F.coalesce(F.length(text) < 30, F.lit(False)),
        "no_evidence": open_ & F.col("detected_language").isNull() & text.isNull(),
    })


def flag_empty_resources(df: DataFrame, text_col: str = "description") -> DataFrame:
    """Unsettled repositories with no text, no detection and size below 1 are dropped."""
    empty = (F.col("detected_language").isNull() & F.col(text_col).isNull()
             & F.col("finalized_language").isNull()
             & F.coalesce(F.col("size") < 1, F.lit(False)))
    return df.withColumn("keep_resource",
                         F.when(empty, F.lit(False)).otherwise(F.col("keep_resource")))


def _detect(df: DataFrame, text_col: str, language_col: str, confidence_col: str,
            detector: Callable[[Column], Column] | None) -> DataFrame:
    if detector is None:
        return with_detected_language(df, text_col, language_col, confidence_col)
    return (df.withColumn("__found", detector(F.col(text_col)))
            .withColumns({language_col: F.col("__found.language"),
                          confidence_col: F.col("__found.confidence")})
            .drop("__found"))


def detect_languages(df: DataFrame, text_col: str, *, only_missing: bool = False,
                     detector: Callable[[Column], Column] | None = None) -> DataFrame:
    """Fill missing text with '' and detect each hit's language and confidence.

    With ``only_missing`` only hits that have neither a detected nor a final
    language are detected; every other hit keeps its values (and its text).
    ``detector`` maps a text column to ``struct(language, confidence)``; by
    default the function-word detector of ``tessera.functions.language``.
    """
    if not only_missing or "detected_language" not in df.columns:
        filled = df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
        return _detect(filled, text_col, "detected_language", "detected_language_confidence",
                       detector)
    needs = F.col("detected_language").isNull() & F.col("finalized_language").isNull()
    marked = (df.withColumn("__detect_needs", needs)
              .withColumn(text_col, F.when(F.col("__detect_needs"), F.coalesce(F.col(text_col), F.lit("")))
                          .otherwise(F.col(text_col)))
              .withColumn("__detect_text", F.when(F.col("__detect_needs"), F.col(text_col))))
    found = _detect(marked, "__detect_text", "__detect_language", "__detect_confidence", detector)
    return (found.withColumns({
        "detected_language": F.when(F.col("__detect_needs"), F.col("__detect_language"))
        .otherwise(F.col("detected_language")),
        "detected_language_confidence": F.when(F.col("__detect_needs"), F.col("__detect_confidence"))
        .otherwise(F.col("detected_language_confidence")),
    }).drop("__detect_needs", "__detect_text", "__detect_language", "__detect_confidence"))


def fill_within_entity(df: DataFrame, key: str, order_col: str = "row_id") -> DataFrame:
    """Give every hit of an entity the entity's first detected and final language
    and keep flag (each its own first non-null) and its largest confidence."""
    conf = F.col("detected_language_confidence")
    facts = df.groupBy(key).agg(
        first_non_null("detected_language", order_col).alias("__d"),
        first_non_null("finalized_language", order_col).alias("__f"),
        first_non_null("keep_resource", order_col).alias("__k"),
        F.max(F.when(~F.isnan(conf), conf)).alias("__c"))
    return (df.join(facts, key, "left")
            .withColumns({"detected_language": F.col("__d"),
                          "finalized_language": F.col("__f"),
                          "keep_resource": F.col("__k"),
                          "detected_language_confidence": F.col("__c")})
            .drop("__d", "__f", "__k", "__c"))


def with_cleaned_query(df: DataFrame) -> DataFrame:
    return df.withColumn("cleaned_search_query", clean_search_query("search_query"))


def latest_per_key(df: DataFrame, key: str, order_col: str = "row_id") -> DataFrame:
    """Newest hit per entity and cleaned query: latest parsed query time,
    missing times last, ties to the smallest ``order_col``."""
    t = F.col("query_time")
    timed = df.withColumn("query_time", parse_query_time("search_query_time"))
    order = F.struct(t.isNotNull().alias("has"), t.alias("t"), (-F.col(order_col)).alias("o"))
    return pick_row(timed.withColumn("__ord", order), [key, "cleaned_search_query"],
                    F.col("__ord")).drop("__ord")


def repair_queries(df: DataFrame, key: str, order_col: str = "row_id",
                   pattern: str = BAD_QUERY, source: str = REPAIR_SOURCE) -> DataFrame:
    """Entities hit by a known-bad query take, on all rows, the raw query of
    their last hit from ``source`` as the cleaned query."""
    from_source = F.col("search_term_source") == source
    bad = from_source & F.col("search_query").contains(pattern)
    facts = (df.groupBy(key)
             .agg(F.max(F.coalesce(bad, F.lit(False))).alias("__bad"),
                  F.max_by("search_query", F.when(from_source, F.col(order_col))).alias("__q"))
             .where("__bad"))
    return (df.join(facts, key, "left")
            .withColumn("repaired", F.coalesce(F.col("__bad"), F.lit(False)))
            .withColumn("cleaned_search_query",
                        F.when(F.col("repaired"), F.col("__q"))
                        .otherwise(F.col("cleaned_search_query")))
            .drop("__bad", "__q"))


def conflicts(df: DataFrame, key: str) -> DataFrame:
    """Entities whose hits carry more than one distinct final language (null
    counted as a value), with that count and the distinct detected count."""
    return (df.groupBy(key)
            .agg(count_distinct_with_null("finalized_language").alias("count"),
                 count_distinct_with_null("detected_language").alias("n_detected"),
                 F.max("detected_language").alias("only_detected"))
            .where(F.col("count") > 1))


def auto_resolve_conflicts(df: DataFrame, key: str, marker: str | None = "resolved") -> DataFrame:
    """A conflicting entity whose hits share one detected language (null
    counting) takes it as final on every hit, even when it is null."""
    settled = (conflicts(df, key).where(F.col("n_detected") == 1)
               .select(key, F.col("only_detected").alias("finalized_language")))
    return keyed_update(df, settled, key, ["finalized_language"], marker=marker)


def consistency_report(df: DataFrame, key: str) -> DataFrame:
    """Entities with no final language or with several detected languages,
    final languages or keep flags (distinct non-null values)."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("detected_language").alias("n_detected"),
                 F.count_distinct("finalized_language").alias("n_final"),
                 F.count_distinct("keep_resource").alias("n_keep"))
            .where((F.col("n_final") == 0) | (F.col("n_detected") > 1)
                   | (F.col("n_final") > 1) | (F.col("n_keep") > 1)))


def first_appearances(df: DataFrame, key: str, columns: Sequence[str], *,
                      order_col: str = "row_id", keep_null: bool = True) -> DataFrame:
    """Per entity, each column's distinct values in order of first appearance.

    Values are reduced to (entity, column, value, first row) before anything is
    collected, so an array holds distinct values only, never a group's rows.
    """
    stacked = df.select(
        key, order_col,
        F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("string").alias("v"))
                            for i, c in enumerate(columns)])).alias("__cv"))
    firsts = (stacked.groupBy(key, F.col("__cv.c").alias("c"), F.col("__cv.v").alias("v"))
              .agg(F.min(order_col).alias("o")))
    wanted = F.lit(True) if keep_null else F.col("v").isNotNull()
    aggs = [F.transform(F.array_sort(F.collect_list(
        F.when((F.col("c") == i) & wanted, F.struct("o", "v")))), lambda s: s["v"]).alias(c)
        for i, c in enumerate(columns)]
    return firsts.groupBy(key).agg(*aggs)


def suggestions(df: DataFrame, key: str, order_col: str = "row_id") -> DataFrame:
    """One proposed language per entity: the label of its distinct detected
    languages, else of its natural languages, else 'None', reduced when it
    names several languages."""
    seen = first_appearances(df, key, ["detected_language", "natural_language"],
                             order_col=order_col, keep_null=False)
    label = (F.when(F.size("detected_language") > 0, list_to_label(F.col("detected_language")))
             .when(F.size("natural_language") > 0, list_to_label(F.col("natural_language")))
             .otherwise(F.lit("None")))
    return seen.select(key, settle_label(label).alias("suggestion"))


def review_queue(df: DataFrame, key: str, order_col: str = "row_id") -> DataFrame:
    """Entities with any unsettled hit, numbered by their first unsettled row:
    ``first_row_id``, 0-based ``position``, ``total`` and ``remaining``."""
    firsts = (df.where(F.col("finalized_language").isNull())
              .groupBy(key).agg(F.min(order_col).alias("first_row_id")))
    ranked = global_position(firsts, "first_row_id")
    return ranked.withColumn("remaining", F.col("total") - F.col("position"))


def apply_queue_decisions(df: DataFrame, decisions: DataFrame, key: str, *,
                          kind: str, order_col: str = "row_id",
                          marker: str | None = "decided") -> DataFrame:
    """Apply each entity's newest queue decision to all of its hits.

    The hit is kept unless the keep answer is exactly 'n'; the final language
    is the suggestion unless the accept answer is exactly 'n', in which case
    it is the typed language.  A resulting 'None' is stored as null.
    """
    current = current_decisions(
        decisions.where((F.col("entity_kind") == kind) & (F.col("stage") == "queue")),
        ["entity"]).withColumnRenamed("entity", key)
    decided = current.join(suggestions(df, key, order_col), key, "left")
    accept_typed = F.coalesce(F.col("accept_answer") == "n", F.lit(False))
    updates = decided.select(
        key,
        (~F.coalesce(F.col("keep_answer") == "n", F.lit(False))).alias("keep_resource"),
        none_to_null(F.when(accept_typed, F.col("typed_language"))
                     .otherwise(F.col("suggestion"))).alias("finalized_language"))
    return keyed_update(df, updates, key, ["keep_resource", "finalized_language"], marker=marker)


def conflict_decisions(decisions: DataFrame, key: str, kind: str) -> DataFrame:
    """Newest typed answer per entity at the conflict stage."""
    return (current_decisions(
        decisions.where((F.col("entity_kind") == kind) & (F.col("stage") == "conflict")),
        ["entity"])
        .select(F.col("entity").alias(key), F.col("typed_language").alias("finalized_language")))


def settle_conflicts(df: DataFrame, decisions: DataFrame, key: str, kind: str) -> DataFrame:
    """Settle conflicting entities: one shared detected language wins
    automatically; otherwise the newest conflict answer, as typed, applies."""
    found = conflicts(df, key)
    auto = found.where(F.col("n_detected") == 1).select(
        key, F.col("only_detected").alias("finalized_language"))
    typed = (found.where(F.col("n_detected") != 1).select(key)
             .join(conflict_decisions(decisions, key, kind), key))
    return keyed_update(df, auto.unionByName(typed), key, ["finalized_language"])


def backfill_history(current: DataFrame, prior: DataFrame, key: str,
                     terms: Sequence[str]) -> DataFrame:
    """Current hits plus prior hits for ``terms`` whose (entity, cleaned query)
    the current hits lack; ``origin`` tells them apart."""
    cur = current.withColumn("origin", F.lit("current"))
    missing = (prior.where(F.col("search_term_source").isin(*terms))
               .join(current.select(key, "cleaned_search_query")
                     .where(F.col("cleaned_search_query").isNotNull()).distinct(),
                     [key, "cleaned_search_query"], "left_anti")
               .withColumn("origin", F.lit("prior")))
    return cur.unionByName(missing, allowMissingColumns=True)


def clean_search_results(df: DataFrame, key: str, text_col: str, *,
                         is_repo: bool, detector=None) -> DataFrame:
    """Drop repeated (entity, cleaned query) hits, set defaults, turn sentinels
    into null, detect missing languages, settle final languages by the rules
    and flag weak evidence (and, for repositories, empty resources)."""
    out = keep_first(df, [key, "cleaned_search_query"])
    if "keep_resource" not in out.columns:
        out = out.withColumn("keep_resource", F.lit(True))
    if "finalized_language" not in out.columns:
        out = out.withColumn("finalized_language", F.lit(None).cast("string"))
    out = sentinel_to_null(out).withColumn("__text", F.col(text_col))
    out = detect_languages(out, text_col, only_missing=True, detector=detector)
    out = finalize_language(out)
    out = weak_evidence_flags(out, "__text")
    if is_repo:
        out = flag_empty_resources(out, "__text")
    return out.drop("__text")


def consolidate_search_results(new: DataFrame, key: str, text_col: str, *,
                               prior: DataFrame | None = None,
                               terms: Sequence[str] = (REPAIR_SOURCE,),
                               is_repo: bool = True, detector=None) -> DataFrame:
    """Whole curation of one entity kind: normalise queries, add history,
    harmonise entities, keep the newest hit per query, repair bad queries and
    clean.  Without a prior snapshot the newest-hit step is skipped."""
    hits = with_cleaned_query(new)
    if prior is not None:
        hits = backfill_history(hits, with_cleaned_query(prior), key, terms)
    # Before filling, or the text 'None' would overwrite an entity's real language.
    hits = sentinel_to_null(hits)
    # Each per-entity step aggregates its input and joins the facts back, so
    # it reads that input twice; materialising the hits between steps keeps
    # the stored tables from being scanned once per path through the plan.
    hits = cut_lineage(fill_within_entity(hits, key))
    if prior is not None:
        hits = latest_per_key(hits, key)
    hits = cut_lineage(repair_queries(hits, key))
    return clean_search_results(hits, key, text_col, is_repo=is_repo, detector=detector)
