"""Search-hit curation jobs over ``repo_hits``, ``repo_hits_prior``,
``user_hits`` and the append-only ``language_decisions`` log.

Each job reads the stored tables from ``data_dir`` and returns a DataFrame;
jobs that publish tables (review queues, reviewed snapshots) also write them
under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.functions.language import with_detected_language
from tessera.operators import frames as FR
from tessera.operators import language as L
from tessera.session import cut_lineage, run_dir, work_dir
from tessera.sources.snapshots import publish, record_once, source_tag
from tessera.tables import read_table

TERMS = ["Digital Humanities"]


def _repos(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "repo_hits")


def _users(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "user_hits")


def _decisions(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "language_decisions")


# --- scalar steps -----------------------------------------------------------

def clean_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised query of every repository hit."""
    return _repos(spark, data_dir).select(
        "row_id", T.clean_search_query("search_query").alias("cleaned_search_query"))


def parse_query_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed query time of every repository hit (missing -> 2022-10-10)."""
    return _repos(spark, data_dir).select(
        "row_id", T.parse_query_time("search_query_time").alias("query_time"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language cells 'None' and NaN confidences as null."""
    return L.sentinel_to_null(_repos(spark, data_dir)).select(
        "row_id", "natural_language", "detected_language", "finalized_language",
        "detected_language_confidence", "keep_resource")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing descriptions become '' before detection."""
    return _repos(spark, data_dir).select(
        "row_id", F.coalesce("description", F.lit("")).alias("description"))


def string_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text tests behind the language rules, as boolean columns."""
    n, d = F.col("natural_language"), F.col("detected_language")
    false = F.lit(False)
    return _repos(spark, data_dir).select(
        "row_id",
        F.coalesce(d.contains("zh"), false).alias("detected_zh"),
        F.coalesce(n.contains("fr") & d.contains("fr"), false).alias("both_fr"),
        F.coalesce(n == "xh, zu", false).alias("natural_xh_zu"),
        F.coalesce(F.col("search_query").contains(L.BAD_QUERY), false).alias("bad_query"),
        F.length("description").cast("long").alias("description_chars"))


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsettled hits detected as an accepted code take that code as final."""
    return L.accept_listed_codes(L.sentinel_to_null(_repos(spark, data_dir))).select(
        "row_id", "finalized_language")


def finalize_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final language of every hit after the five ordered rules."""
    return L.finalize_language(L.sentinel_to_null(_repos(spark, data_dir))).select(
        "row_id", "finalized_language")


def flag_weak_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak-evidence flags of hits left unsettled by the rules."""
    hits = L.finalize_language(L.sentinel_to_null(_repos(spark, data_dir)))
    return L.weak_evidence_flags(hits).select(
        "row_id", "low_confidence", "short_text", "no_evidence")


def flag_empty_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep flag after dropping empty, unsettled repositories."""
    hits = L.finalize_language(L.sentinel_to_null(_repos(spark, data_dir)))
    return L.flag_empty_resources(hits).select("row_id", "keep_resource")


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected language and confidence of every repository and user hit."""
    repos = L.detect_languages(_repos(spark, data_dir), "description")
    users = L.detect_languages(_users(spark, data_dir), "bio")
    return (repos.select(F.lit("repo").alias("entity_kind"), F.col("full_name").alias("entity"),
                         "row_id", F.col("description").alias("text"),
                         "detected_language", "detected_language_confidence")
            .unionByName(users.select(F.lit("user").alias("entity_kind"),
                                      F.col("login").alias("entity"), "row_id",
                                      F.col("bio").alias("text"), "detected_language",
                                      "detected_language_confidence")))


def detect_missing_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect only hits with neither a detected nor a final language."""
    cols = ["row_id", "detected_language", "detected_language_confidence", "finalized_language"]
    repos = L.detect_languages(L.sentinel_to_null(_repos(spark, data_dir)), "description",
                               only_missing=True)
    users = L.detect_languages(L.sentinel_to_null(_users(spark, data_dir)), "bio",
                               only_missing=True)
    return (repos.select(F.lit("repo").alias("entity_kind"),
                         F.col("full_name").alias("entity"), *cols)
            .unionByName(users.select(F.lit("user").alias("entity_kind"),
                                      F.col("login").alias("entity"), *cols)))


# --- per-entity steps -------------------------------------------------------

def fill_within_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-wide detected/final language, keep flag and top confidence."""
    return L.fill_within_entity(_repos(spark, data_dir), "full_name").select(
        "row_id", "full_name", "detected_language", "detected_language_confidence",
        "finalized_language", "keep_resource")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest hit per repository and cleaned query."""
    hits = L.with_cleaned_query(_repos(spark, data_dir))
    return L.latest_per_key(hits, "full_name").select(
        "full_name", "cleaned_search_query", "row_id", "query_time")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First hit per repository and cleaned query, by row order."""
    hits = L.with_cleaned_query(_repos(spark, data_dir)).select(
        "full_name", "cleaned_search_query", "row_id", "search_query_time")
    return FR.keep_first(hits, ["full_name", "cleaned_search_query"])


def repair_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned queries with known-bad searches repaired per repository."""
    hits = L.with_cleaned_query(_repos(spark, data_dir))
    return L.repair_queries(hits, "full_name").select(
        "row_id", "full_name", "cleaned_search_query", "repaired")


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current hits plus prior hits of the chosen terms they lack."""
    cur = L.with_cleaned_query(_repos(spark, data_dir))
    prior = L.with_cleaned_query(read_table(spark, data_dir, "repo_hits_prior"))
    return L.backfill_history(cur, prior, "full_name", TERMS).select(
        "origin", "row_id", "full_name", "cleaned_search_query")


def filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits whose source term is one of the chosen terms."""
    return (_repos(spark, data_dir).where(F.col("search_term_source").isin(*TERMS))
            .select("row_id", "search_term_source"))


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits still waiting for a language decision and not dropped."""
    hits = _repos(spark, data_dir)
    pending = (T.none_to_null("finalized_language").isNull()
               & F.coalesce(F.col("keep_resource"), F.lit(True)))
    return hits.where(pending).select("row_id", "full_name", "finalized_language",
                                      "keep_resource")


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current hits whose repository occurs in the prior snapshot."""
    prior = read_table(spark, data_dir, "repo_hits_prior").select("full_name")
    return _repos(spark, data_dir).join(prior, "full_name", "left_semi").select(
        "row_id", "full_name")


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final language overwritten by each repository's newest conflict answer."""
    answers = L.conflict_decisions(_decisions(spark, data_dir), "full_name", "repo")
    return FR.keyed_update(_repos(spark, data_dir), answers, "full_name",
                           ["finalized_language"]).select(
        "row_id", "full_name", "finalized_language")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (repository, final language) combinations."""
    return _repos(spark, data_dir).select("full_name", "finalized_language").distinct()


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """First known description, URL and size per repository."""
    return _repos(spark, data_dir).groupBy("full_name").agg(
        FR.first_non_null("description").alias("description"),
        FR.first_non_null("html_url").alias("html_url"),
        FR.first_non_null("size").alias("size"))


def conflict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories with several distinct final languages (null counting)."""
    return L.conflicts(L.sentinel_to_null(_repos(spark, data_dir)), "full_name").select(
        "full_name", "count")


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicting repositories ranked by their number of final languages."""
    found = conflict_counts(spark, data_dir)
    ranked = FR.global_position(
        found.withColumn("__ord", F.struct(-F.col("count"), F.col("full_name"))),
        "__ord", total_col=None)
    return (ranked.select("full_name", "count", (F.col("position") + 1).alias("rank"))
            .orderBy("rank"))


def auto_resolve_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicts settled where all hits share one detected language."""
    hits = L.sentinel_to_null(_repos(spark, data_dir))
    return L.auto_resolve_conflicts(hits, "full_name").select(
        "row_id", "full_name", "finalized_language", "resolved")


def entity_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories lacking a final language or holding several labels."""
    return L.consistency_report(_repos(spark, data_dir), "full_name")


def suggest_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """One proposed language per repository."""
    return L.suggestions(_repos(spark, data_dir), "full_name")


def list_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's distinct detected languages as one label."""
    seen = L.first_appearances(_repos(spark, data_dir), "full_name",
                               ["detected_language"], keep_null=False)
    return seen.select("full_name", T.list_to_label("detected_language").alias("label"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """User hits stacked under repository hits by column name."""
    return FR.union_by_name([_repos(spark, data_dir), _users(spark, data_dir)]).select(
        "input_index", "row_id", "full_name", "login", "description", "bio", "search_query")


# --- review -----------------------------------------------------------------

def _queue(hits: DataFrame, key: str) -> DataFrame:
    return L.review_queue(hits.withColumn("finalized_language",
                                          T.none_to_null("finalized_language")), key)


def language_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories with an unsettled hit, in order of first appearance."""
    return _queue(_repos(spark, data_dir), "full_name").select(
        "full_name", "first_row_id", "position")


def review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review queue as item i of n with the number remaining."""
    return _queue(_repos(spark, data_dir), "full_name").select(
        "full_name", "position", "total", "remaining")


def review_queue_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued repositories ordered by how many hits they carry, most first
    (ties by first unsettled row), so the reviewer settles the entities that
    touch most rows first.

    Hit counts are partial aggregates; the order is numbered without a
    single-task sort (range partitions plus per-partition offsets).
    """
    hits = _repos(spark, data_dir)
    queue = _queue(hits, "full_name").select("full_name", "first_row_id")
    sizes = hits.groupBy("full_name").agg(F.count(F.lit(1)).alias("hits"))
    sized = queue.join(sizes, "full_name").withColumn(
        "__order", F.struct((-F.col("hits")).alias("h"), F.col("first_row_id").alias("r")))
    return (FR.global_position(sized, "__order", total_col=None)
            .select("full_name", "hits", "first_row_id", "position"))


def _evidence(hits: DataFrame, key: str, cols: dict[str, str]) -> DataFrame:
    """Per queued entity its place, a suggestion and the distinct values of ``cols`` (name -> hit column)."""
    # The queue and the queued entities' hits each feed several aggregates;
    # materialising them once keeps the hits from being re-read per aggregate.
    queue = cut_lineage(_queue(hits, key))
    queued_hits = cut_lineage(hits.join(queue.select(key), key, "left_semi"))
    seen = L.first_appearances(queued_hits, key, list(cols.values()))
    sugg = L.suggestions(queued_hits, key)
    return (queue.join(sugg, key).join(seen, key)
            .select(key, "position", "total", "suggestion",
                    *[F.col(src).alias(name) for name, src in cols.items()]))


def review_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queued repository the distinct evidence a reviewer needs."""
    return _evidence(_repos(spark, data_dir), "full_name", {
        "urls": "html_url", "descriptions": "description",
        "natural_languages": "natural_language", "detected_languages": "detected_language",
        "queries": "search_query", "terms": "search_term", "sources": "search_term_source"})


def user_review_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queued user or organisation the distinct evidence a reviewer needs."""
    return _evidence(_users(spark, data_dir), "login", {
        "urls": "html_url", "types": "type", "bios": "bio", "locations": "location",
        "natural_languages": "natural_language", "detected_languages": "detected_language",
        "queries": "search_query", "terms": "search_term", "sources": "search_term_source"})


def resume_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved unsettled hits whose repository is still pending in the new hits."""
    new = L.sentinel_to_null(_repos(spark, data_dir))
    pending = new.where(F.col("finalized_language").isNull()
                        & F.coalesce(F.col("keep_resource"), F.lit(True))).select("full_name")
    saved = L.sentinel_to_null(read_table(spark, data_dir, "repo_hits_prior"))
    return (saved.where(F.col("finalized_language").isNull())
            .join(pending, "full_name", "left_semi").select("row_id", "full_name"))


def apply_language_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest queue decision of each repository applied to all its hits."""
    out = L.apply_queue_decisions(_repos(spark, data_dir), _decisions(spark, data_dir),
                                  "full_name", kind="repo")
    return out.select("row_id", "full_name", "keep_resource", "finalized_language", "decided")


def conflict_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicting repositories with several detected languages, with the
    newest typed conflict answer."""
    found = (L.conflicts(L.sentinel_to_null(_repos(spark, data_dir)), "full_name")
             .where(F.col("n_detected") > 1))
    answers = L.conflict_decisions(_decisions(spark, data_dir), "full_name", "repo")
    return found.join(answers, "full_name", "left").select(
        "full_name", F.col("count").alias("n_final"), "n_detected",
        F.col("finalized_language").alias("decided_language"))


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decision per entity and stage from the append-only log."""
    return FR.current_decisions(_decisions(spark, data_dir),
                                ["entity_kind", "entity", "stage"]).select(
        "entity_kind", "entity", "stage", "seq", "keep_answer", "accept_answer",
        "typed_language", "decided_at")


def _open_entities(hits: DataFrame, key: str, kind: str) -> DataFrame:
    """Per entity whether it needs a language, and whether its hits suggest one."""
    hits = L.sentinel_to_null(hits)
    return hits.groupBy(F.col(key).alias("entity")).agg(
        F.bool_or(F.col("finalized_language").isNull()).alias("unsettled"),
        F.bool_or(F.coalesce("detected_language", "natural_language").isNotNull()).alias("suggested"),
    ).withColumn("entity_kind", F.lit(kind))


def answer_history(answers: DataFrame, entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The review's state after each day of ``answers``, and the entities still open at the end.

    An entity's answer with the highest ``seq`` so far counts.  Days are
    compared through what changed on them: each entity's few answered days are
    walked in order, and the changes of all entities are added up.
    """
    keys = ["entity_kind", "entity"]
    daily = answers.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("answers"),
        F.max(F.struct("seq", "accept_answer", "typed_language")).alias("answer"))
    so_far = Window.partitionBy(*keys).orderBy("day")
    typed = F.coalesce(F.col("answer.accept_answer") == "n", F.lit(False))
    states = (daily.withColumn("answer", F.max("answer").over(so_far)).join(entities, keys, "left")
              .withColumn("open", F.when(typed, F.col("answer.typed_language").isNull()).otherwise(~F.col("suggested"))))
    before = F.coalesce(F.lag("open").over(so_far), F.col("unsettled"))
    changes = states.withColumns({
        "first": (F.row_number().over(so_far) == 1) & F.col("open").isNotNull(),
        "opened": F.coalesce(F.col("open").cast("int") - before.cast("int"), F.lit(0))})
    days = changes.groupBy("entity_kind", "day").agg(
        F.sum("answers").alias("answers"), F.count_if("first").alias("decided"), F.sum("opened").alias("opened"))
    start = entities.groupBy("entity_kind").agg(F.count_if("unsettled").alias("start"))
    until = Window.partitionBy("entity_kind").orderBy("day")
    history = days.join(start, "entity_kind", "left").select(
        "entity_kind", "day", "answers", F.sum("decided").over(until).alias("decided"),
        (F.coalesce("start", F.lit(0)) + F.sum("opened").over(until)).alias("remaining"))
    last = states.groupBy(*keys).agg(F.max_by("open", "day").alias("open"))
    still_open = (entities.join(last, keys, "left").where(F.coalesce("open", "unsettled"))
                  .select(*keys, F.col("open").isNotNull().alias("answered")))
    return history, still_open


def record_language_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the reviewers' answers, republish the queue, and report what remained after each day.

    The log takes every answer once, so recording a day again changes nothing.
    ``published`` finds the newest queue under its fixed name.
    """
    tag = source_tag(data_dir.rstrip("/"))
    answers = (_decisions(spark, data_dir).where("stage = 'queue' and entity_kind in ('repo', 'user')")
               .select("seq", "entity_kind", "entity", T.none_to_null("accept_answer").alias("accept_answer"),
                       T.none_to_null("typed_language").alias("typed_language"), F.to_date("decided_at").alias("day")))
    log = record_once(answers, work_dir(spark, "tessera-saved", "language_answers", tag), ["seq"])
    entities = cut_lineage(_open_entities(_repos(spark, data_dir), "full_name", "repo")
                           .unionByName(_open_entities(_users(spark, data_dir), "login", "user")))
    history, still_open = answer_history(log, entities)
    publish(spark, work_dir(spark, "tessera-saved", "language_queue", tag), still_open.write.parquet)
    return history


def settled_language_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled languages beside the language that each hit's text is written in."""
    texts = [hits.select(F.lit(kind).alias("entity_kind"), "row_id", "finalized_language", F.col(text).alias("text"))
             for kind, hits, text in (("repo", _repos(spark, data_dir), "description"),
                                      ("user", _users(spark, data_dir), "bio"))]
    settled = texts[0].unionByName(texts[1]).where("finalized_language <> 'None'").where(F.rlike("text", F.lit(r"\p{L}")))
    main = F.lower(F.substring_index("finalized_language", "-", 1))
    return with_detected_language(settled, "text", "written_language").select(
        "entity_kind", "row_id", "finalized_language", "written_language",
        (main == F.col("written_language")).alias("agrees"))


def _language_queue(spark, data_dir, hits, key, kind) -> DataFrame:
    hits = L.sentinel_to_null(hits)
    current = L.apply_queue_decisions(hits, _decisions(spark, data_dir), key, kind=kind,
                                      marker=None)
    queue = L.review_queue(current, key).join(L.suggestions(hits, key), key, "left")
    queue = queue.select(key, "first_row_id", "position", "total", "remaining", "suggestion")
    path = run_dir(spark, f"{kind}_language_queue")
    queue.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repo_language_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the repository review queue left after the decisions so far."""
    return _language_queue(spark, data_dir, _repos(spark, data_dir), "full_name", "repo")


def user_language_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user review queue left after the decisions so far."""
    return _language_queue(spark, data_dir, _users(spark, data_dir), "login", "user")


def _reviewed_hits(spark, data_dir, hits, key, kind) -> DataFrame:
    """Hits with all decisions applied and conflicts settled, written with the conflicts that are left."""
    decisions = _decisions(spark, data_dir)
    hits = L.sentinel_to_null(hits)
    reviewed = L.apply_queue_decisions(hits, decisions, key, kind=kind, marker=None)
    settled = L.settle_conflicts(reviewed, decisions, key, kind)
    out_dir = run_dir(spark, f"{kind}_language_apply")
    settled.write.mode("overwrite").parquet(f"{out_dir}/hits")
    reviewed = spark.read.parquet(f"{out_dir}/hits")
    L.conflicts(reviewed, key).write.mode("overwrite").parquet(f"{out_dir}/conflicts")
    return reviewed


def _language_apply(spark, data_dir, hits, key, kind) -> DataFrame:
    return _reviewed_hits(spark, data_dir, hits, key, kind).select("row_id", key, "keep_resource", "finalized_language")


def repo_language_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed repository hits, conflicts settled, written as a new snapshot."""
    return _language_apply(spark, data_dir, _repos(spark, data_dir), "full_name", "repo")


def user_language_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed user hits, conflicts settled, written as a new snapshot."""
    return _language_apply(spark, data_dir, _users(spark, data_dir), "login", "user")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many repositories and users remain in each language and source once all decisions are applied."""
    kinds = [("repo", "full_name", _repos(spark, data_dir)), ("user", "login", _users(spark, data_dir))]
    counts = [_reviewed_hits(spark, data_dir, hits, key, kind).where(F.coalesce("keep_resource", F.lit(True)))
              .groupBy("search_term_source", T.none_to_null("finalized_language").alias("language"))
              .agg(F.count_distinct(key).alias("entities"), F.count(F.lit(1)).alias("hits"))
              .select(F.lit(kind).alias("entity_kind"), "*") for kind, key, hits in kinds]
    return counts[0].unionByName(counts[1])


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each search term brings: repositories found, new, found by no other term, dropped in review, or gone.

    All counts are of distinct repositories, so repeated hits change nothing.
    """
    terms = ["search_term_source", "search_term"]
    now = _repos(spark, data_dir).select(*terms, "full_name").distinct()
    then = read_table(spark, data_dir, "repo_hits_prior").select(*terms, "full_name").distinct()
    finders = now.groupBy("full_name").agg(F.count(F.lit(1)).alias("finders"))
    known = then.select("full_name", F.lit(True).alias("known")).distinct()
    answers = _decisions(spark, data_dir).where("entity_kind = 'repo' and stage = 'queue'")
    dropped = (FR.current_decisions(answers, ["entity"]).where("keep_answer = 'n'")
               .select(F.col("entity").alias("full_name"), F.lit(True).alias("dropped")))
    no = F.lit(False)
    found = (now.join(finders, "full_name").join(known, "full_name", "left").join(dropped, "full_name", "left")
             .select(*terms, F.lit(True).alias("found"), F.col("known").isNull().alias("fresh"),
                     (F.col("finders") == 1).alias("only_here"), F.coalesce("dropped", no).alias("dropped"), no.alias("gone")))
    gone = then.join(finders, "full_name", "left_anti").select(
        *terms, *[no.alias(c) for c in ("found", "fresh", "only_here", "dropped")], F.lit(True).alias("gone"))
    rest = then.select(*terms).distinct().select(*terms, *[no.alias(c) for c in found.columns[2:]])
    return (found.unionByName(gone).unionByName(rest).groupBy(*terms)
            .agg(*[F.count_if(c).alias(c) for c in found.columns[2:]]))


def suggestion_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reviewers answered each suggested language, as a share of the entities it was suggested for.

    An answer is the language typed when the suggestion was refused, else the suggestion.
    """
    decisions = _decisions(spark, data_dir).where("stage = 'queue'")
    outcomes = []
    for kind, key, hits in (("repo", "full_name", _repos(spark, data_dir)), ("user", "login", _users(spark, data_dir))):
        newest = FR.current_decisions(decisions.where(F.col("entity_kind") == kind), ["entity"]).select(
            F.col("entity").alias(key), "accept_answer", "typed_language")
        outcomes.append(L.suggestions(L.sentinel_to_null(hits), key).join(newest, key).select(
            F.lit(kind).alias("entity_kind"), "suggestion", T.none_to_null(F.when(
                F.col("accept_answer") == "n", F.col("typed_language")).otherwise(F.col("suggestion"))).alias("answer")))
    counts = (outcomes[0].unionByName(outcomes[1]).groupBy("entity_kind", "suggestion", "answer")
              .agg(F.count(F.lit(1)).alias("entities")))
    suggested = Window.partitionBy("entity_kind", "suggestion")
    return counts.withColumn("share", F.col("entities") / F.sum("entities").over(suggested))


# --- whole jobs -------------------------------------------------------------

def clean_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned repository and user hits, stacked by column name."""
    repos = L.clean_search_results(L.with_cleaned_query(_repos(spark, data_dir)),
                                   "full_name", "description", is_repo=True)
    users = L.clean_search_results(L.with_cleaned_query(_users(spark, data_dir)),
                                   "login", "bio", is_repo=False)
    return FR.union_by_name([repos, users])


def repo_hits_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole repository curation, merging new hits with the prior run."""
    return L.consolidate_search_results(
        _repos(spark, data_dir), "full_name", "description",
        prior=read_table(spark, data_dir, "repo_hits_prior"), terms=TERMS, is_repo=True)


def user_hits_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole user curation (no prior snapshot exists for users)."""
    return L.consolidate_search_results(_users(spark, data_dir), "login", "bio",
                                        terms=TERMS, is_repo=False)
