"""Reference SQL (DuckDB dialect) stating what the search-hit jobs return.

Each constant is run over the stored tables registered as views under their
own names; the tests compare it with the Spark job of the same meaning.
"""

# Normalised query: '%22' and '"' removed, '%3A' -> ':', cut at '&page'.
_CLEAN = "split_part(replace(replace(replace({q}, '%22', ''), '\"', ''), '%3A', ':'), '&page', 1)"

_ACCEPTED = "('en', 'ny', 'ha', 'ig', 'lb', 'mg', 'sm', 'sn', 'st', 'tl', 'yo')"

_RULES = f"""CASE WHEN d IN {_ACCEPTED} THEN d
     WHEN n = d THEN d
     WHEN contains(d, 'zh') AND n = 'zh' THEN d
     WHEN contains(n, 'fr') AND contains(d, 'fr') THEN 'fr'
     WHEN n = 'xh, zu' THEN d END"""

_QUERY_TIME = r"""CASE WHEN regexp_full_match(coalesce(search_query_time, '2022-10-10'),
       '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
     THEN TRY_CAST(coalesce(search_query_time, '2022-10-10') AS TIMESTAMP) END"""

_NORMALISED = """SELECT *, nullif(natural_language, 'None') AS n, nullif(detected_language, 'None') AS d,
       nullif(finalized_language, 'None') AS f,
       CASE WHEN isnan(detected_language_confidence) THEN NULL
            ELSE detected_language_confidence END AS conf
FROM repo_hits"""

CLEANED_QUERIES = f"SELECT row_id, {_CLEAN.format(q='search_query')} AS cleaned_search_query FROM repo_hits"

QUERY_TIMES = f"SELECT row_id, {_QUERY_TIME} AS query_time FROM repo_hits"

SENTINELS_AS_NULL = """SELECT row_id, nullif(natural_language, 'None') AS natural_language,
       nullif(detected_language, 'None') AS detected_language,
       nullif(finalized_language, 'None') AS finalized_language,
       CASE WHEN isnan(detected_language_confidence) THEN NULL
            ELSE detected_language_confidence END AS detected_language_confidence,
       keep_resource
FROM repo_hits"""

DESCRIPTIONS_DEFAULTED = "SELECT row_id, coalesce(description, '') AS description FROM repo_hits"

RULE_PREDICATES = """SELECT row_id,
       coalesce(contains(detected_language, 'zh'), false) AS detected_zh,
       coalesce(contains(natural_language, 'fr') AND contains(detected_language, 'fr'), false) AS both_fr,
       coalesce(natural_language = 'xh, zu', false) AS natural_xh_zu,
       coalesce(contains(search_query, 'q="Humanities"'), false) AS bad_query,
       length(description)::BIGINT AS description_chars
FROM repo_hits"""

ACCEPTED_CODES_FINAL = f"""WITH h AS ({_NORMALISED})
SELECT row_id, CASE WHEN f IS NULL AND d IN {_ACCEPTED} THEN d ELSE f END AS finalized_language FROM h"""

FINAL_LANGUAGES = f"""WITH h AS ({_NORMALISED})
SELECT row_id, coalesce(f, {_RULES}) AS finalized_language FROM h"""

WEAK_EVIDENCE_FLAGS = f"""WITH h AS ({_NORMALISED}), r AS (SELECT *, coalesce(f, {_RULES}) AS fin FROM h)
SELECT row_id,
       fin IS NULL AND coalesce(conf < 0.5, false) AS low_confidence,
       fin IS NULL AND coalesce(length(description) < 30, false) AS short_text,
       fin IS NULL AND d IS NULL AND description IS NULL AS no_evidence
FROM r"""

EMPTY_RESOURCE_FLAGS = f"""WITH h AS ({_NORMALISED}), r AS (SELECT *, coalesce(f, {_RULES}) AS fin FROM h)
SELECT row_id,
       CASE WHEN d IS NULL AND description IS NULL AND fin IS NULL AND coalesce(size < 1, false)
            THEN false ELSE keep_resource END AS keep_resource
FROM r"""

ENTITY_FILLED_LANGUAGES = """WITH e AS (
  SELECT full_name,
         arg_min(detected_language, row_id) FILTER (WHERE detected_language IS NOT NULL) AS dl,
         arg_min(finalized_language, row_id) FILTER (WHERE finalized_language IS NOT NULL) AS fl,
         arg_min(keep_resource, row_id) FILTER (WHERE keep_resource IS NOT NULL) AS kr,
         max(detected_language_confidence) FILTER (WHERE NOT isnan(detected_language_confidence)) AS c
  FROM repo_hits GROUP BY full_name)
SELECT h.row_id, h.full_name, e.dl AS detected_language, e.c AS detected_language_confidence,
       e.fl AS finalized_language, e.kr AS keep_resource
FROM repo_hits h JOIN e USING (full_name)"""

LATEST_HIT_PER_QUERY = f"""WITH h AS (
  SELECT full_name, {_CLEAN.format(q='search_query')} AS cleaned_search_query, row_id,
         {_QUERY_TIME} AS query_time FROM repo_hits)
SELECT full_name, cleaned_search_query, row_id, query_time FROM (
  SELECT *, row_number() OVER (PARTITION BY full_name, cleaned_search_query
                               ORDER BY query_time DESC NULLS LAST, row_id) AS rn FROM h)
WHERE rn = 1"""

FIRST_HIT_PER_QUERY = f"""WITH h AS (
  SELECT full_name, {_CLEAN.format(q='search_query')} AS cleaned_search_query, row_id,
         search_query_time FROM repo_hits)
SELECT full_name, cleaned_search_query, row_id, search_query_time FROM (
  SELECT *, row_number() OVER (PARTITION BY full_name, cleaned_search_query ORDER BY row_id) AS rn
  FROM h) WHERE rn = 1"""

REPAIRED_QUERIES = f"""WITH e AS (
  SELECT full_name,
         bool_or(search_term_source = 'Digital Humanities' AND contains(search_query, 'q="Humanities"')) AS bad,
         arg_max(search_query, row_id) FILTER (WHERE search_term_source = 'Digital Humanities') AS q
  FROM repo_hits GROUP BY full_name)
SELECT h.row_id, h.full_name,
       CASE WHEN coalesce(e.bad, false) THEN e.q ELSE {_CLEAN.format(q='h.search_query')} END
         AS cleaned_search_query,
       coalesce(e.bad, false) AS repaired
FROM repo_hits h JOIN e USING (full_name)"""

BACKFILLED_HITS = f"""WITH cur AS (SELECT row_id, full_name, {_CLEAN.format(q='search_query')} AS cq FROM repo_hits),
prior AS (SELECT row_id, full_name, {_CLEAN.format(q='search_query')} AS cq, search_term_source
          FROM repo_hits_prior)
SELECT 'current' AS origin, row_id, full_name, cq AS cleaned_search_query FROM cur
UNION ALL
SELECT 'prior', p.row_id, p.full_name, p.cq FROM prior p
WHERE p.search_term_source IN ('Digital Humanities')
  AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.full_name = p.full_name AND c.cq = p.cq)"""

CHOSEN_TERM_HITS = """SELECT row_id, search_term_source FROM repo_hits
WHERE search_term_source IN ('Digital Humanities')"""

PENDING_HITS = """SELECT row_id, full_name, finalized_language, keep_resource FROM repo_hits
WHERE nullif(finalized_language, 'None') IS NULL AND coalesce(keep_resource, true)"""

HITS_SEEN_BEFORE = """SELECT row_id, full_name FROM repo_hits h
WHERE EXISTS (SELECT 1 FROM repo_hits_prior p WHERE p.full_name = h.full_name)"""

# The newest decision row per entity (its answers may be null).
_NEWEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY seq DESC) AS rn
                FROM language_decisions WHERE entity_kind = '{kind}' AND stage = '{stage}')
  WHERE rn = 1)"""

_CONFLICT_ANSWERS = ("SELECT entity AS full_name, typed_language AS typed FROM "
                     + _NEWEST.format(kind="repo", stage="conflict"))

CONFLICT_ANSWERS_APPLIED = f"""WITH a AS ({_CONFLICT_ANSWERS})
SELECT h.row_id, h.full_name,
       CASE WHEN a.full_name IS NOT NULL THEN a.typed ELSE h.finalized_language END AS finalized_language
FROM repo_hits h LEFT JOIN a USING (full_name)"""

DISTINCT_FINAL_LANGUAGES = "SELECT DISTINCT full_name, finalized_language FROM repo_hits"

FIRST_KNOWN_FACTS = """SELECT full_name,
       arg_min(description, row_id) FILTER (WHERE description IS NOT NULL) AS description,
       arg_min(html_url, row_id) FILTER (WHERE html_url IS NOT NULL) AS html_url,
       arg_min(size, row_id) FILTER (WHERE size IS NOT NULL) AS size
FROM repo_hits GROUP BY full_name"""

_FINAL_COUNTS = f"""WITH h AS ({_NORMALISED})
SELECT full_name, (count(DISTINCT f) + max(CASE WHEN f IS NULL THEN 1 ELSE 0 END))::BIGINT AS count,
       (count(DISTINCT d) + max(CASE WHEN d IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_detected,
       max(d) AS only_d
FROM h GROUP BY full_name"""

CONFLICTING_ENTITIES = f"SELECT full_name, count FROM ({_FINAL_COUNTS}) WHERE count > 1"

CONFLICTS_RANKED = f"""SELECT full_name, count,
       row_number() OVER (ORDER BY count DESC, full_name)::BIGINT AS rank
FROM ({_FINAL_COUNTS}) WHERE count > 1"""

AUTO_RESOLVED = f"""WITH c AS ({_FINAL_COUNTS}), h AS ({_NORMALISED})
SELECT h.row_id, h.full_name,
       CASE WHEN c.count > 1 AND c.n_detected = 1 THEN c.only_d ELSE h.f END AS finalized_language,
       c.count > 1 AND c.n_detected = 1 AS resolved
FROM h JOIN c USING (full_name)"""

INCONSISTENT_ENTITIES = """SELECT * FROM (
  SELECT full_name, count(*)::BIGINT AS n_rows, count(DISTINCT detected_language)::BIGINT AS n_detected,
         count(DISTINCT finalized_language)::BIGINT AS n_final,
         count(DISTINCT keep_resource)::BIGINT AS n_keep
  FROM repo_hits GROUP BY full_name)
WHERE n_final = 0 OR n_detected > 1 OR n_final > 1 OR n_keep > 1"""

# Label of the distinct non-null values of column {c} in first-appearance order.
_LABEL = """(SELECT full_name,
        CASE WHEN count(*) = 0 THEN ''
             WHEN count(*) = 1 THEN min(v)
             ELSE string_agg('''' || v || '''', ', ' ORDER BY o) END AS label,
        count(*) AS k
 FROM (SELECT full_name, {c} AS v, min(row_id) AS o FROM {t} WHERE {c} IS NOT NULL
       GROUP BY full_name, {c})
 GROUP BY full_name)"""

DETECTED_LABELS = f"""WITH e AS (SELECT DISTINCT full_name FROM repo_hits), l AS {_LABEL.format(c='detected_language', t='repo_hits')}
SELECT e.full_name, coalesce(l.label, '') AS label FROM e LEFT JOIN l USING (full_name)"""


def _suggestions(table: str) -> str:
    det = _LABEL.format(c="detected_language", t=table)
    nat = _LABEL.format(c="natural_language", t=table)
    return f"""(WITH e AS (SELECT DISTINCT full_name FROM {table}), dl AS {det}, nl AS {nat},
     lab AS (SELECT e.full_name, CASE WHEN dl.k > 0 THEN dl.label WHEN nl.k > 0 THEN nl.label
                                      ELSE 'None' END AS label
             FROM e LEFT JOIN dl USING (full_name) LEFT JOIN nl USING (full_name))
 SELECT full_name, CASE WHEN NOT contains(label, ',') THEN label
                        WHEN contains(label, 'fr') THEN 'fr'
                        WHEN contains(label, 'en') THEN 'en'
                        WHEN contains(label, 'xh') THEN 'en'
                        ELSE label END AS suggestion FROM lab)"""


SUGGESTIONS = f"SELECT * FROM {_suggestions('repo_hits')}"

HITS_STACKED = """SELECT 0::BIGINT AS input_index, row_id, full_name, NULL::VARCHAR AS login, description,
       NULL::VARCHAR AS bio, search_query FROM repo_hits
UNION ALL
SELECT 1, row_id, NULL, login, NULL, bio, search_query FROM user_hits"""

_QUEUE = """(SELECT full_name, first_row_id,
        (row_number() OVER (ORDER BY first_row_id) - 1)::BIGINT AS position,
        count(*) OVER ()::BIGINT AS total
 FROM (SELECT full_name, min(row_id) AS first_row_id FROM repo_hits
       WHERE nullif(finalized_language, 'None') IS NULL GROUP BY full_name))"""

REVIEW_QUEUE = f"SELECT full_name, first_row_id, position FROM {_QUEUE}"

REVIEW_PROGRESS = f"SELECT full_name, position, total, total - position AS remaining FROM {_QUEUE}"

RESUMABLE_SAVED_HITS = """SELECT p.row_id, p.full_name FROM repo_hits_prior p
WHERE nullif(p.finalized_language, 'None') IS NULL
  AND EXISTS (SELECT 1 FROM repo_hits h WHERE h.full_name = p.full_name
              AND nullif(h.finalized_language, 'None') IS NULL AND coalesce(h.keep_resource, true))"""

_QUEUE_DECISIONS = ("SELECT entity AS full_name, keep_answer AS ka, accept_answer AS aa, "
                    "typed_language AS tl, true AS decided FROM "
                    + _NEWEST.replace("{kind}", "{kind}").replace("{stage}", "queue"))


def _decided(table: str, key: str, kind: str, normalise: bool) -> str:
    src = (f"""(SELECT * REPLACE (nullif(natural_language, 'None') AS natural_language,
                               nullif(detected_language, 'None') AS detected_language,
                               nullif(finalized_language, 'None') AS finalized_language)
              FROM {table})""" if normalise else table)
    sugg = _suggestions("src").replace("full_name", "__key")
    dec = _QUEUE_DECISIONS.format(kind=kind).replace("full_name", "__key")
    return f"""(WITH src AS (SELECT *, {key} AS __key FROM {src}),
     s AS {sugg}, k AS ({dec})
 SELECT src.row_id, src.{key},
        CASE WHEN k.decided THEN NOT coalesce(k.ka = 'n', false) ELSE src.keep_resource END AS keep_resource,
        CASE WHEN k.decided THEN nullif(CASE WHEN coalesce(k.aa = 'n', false) THEN k.tl ELSE s.suggestion END, 'None')
             ELSE src.finalized_language END AS finalized_language,
        src.detected_language, coalesce(k.decided, false) AS decided
 FROM src LEFT JOIN k USING (__key) LEFT JOIN s USING (__key))"""


QUEUE_DECISIONS_APPLIED = f"""SELECT row_id, full_name, keep_resource, finalized_language, decided
FROM {_decided('repo_hits', 'full_name', 'repo', normalise=False)}"""

CONFLICT_QUEUE = f"""WITH c AS ({_FINAL_COUNTS}), a AS ({_CONFLICT_ANSWERS})
SELECT c.full_name, c.count AS n_final, c.n_detected, a.typed AS decided_language
FROM c LEFT JOIN a USING (full_name) WHERE c.count > 1 AND c.n_detected > 1"""

CURRENT_DECISIONS = """SELECT entity_kind, entity, stage, seq, keep_answer, accept_answer, typed_language, decided_at
FROM (SELECT *, row_number() OVER (PARTITION BY entity_kind, entity, stage ORDER BY seq DESC) AS rn
      FROM language_decisions) WHERE rn = 1"""


def _remaining_queue(table: str, key: str, kind: str) -> str:
    cur = _decided(table, key, kind, normalise=True)
    norm = f"""(SELECT * REPLACE (nullif(natural_language, 'None') AS natural_language,
                               nullif(detected_language, 'None') AS detected_language)
              FROM {table})"""
    sugg = _suggestions("n").replace("full_name", key)
    return f"""WITH cur AS {cur}, n AS (SELECT * FROM {norm}), s AS {sugg},
q AS (SELECT {key}, min(row_id) AS first_row_id FROM cur WHERE finalized_language IS NULL GROUP BY {key})
SELECT q.{key}, q.first_row_id, (row_number() OVER (ORDER BY first_row_id) - 1)::BIGINT AS position,
       count(*) OVER ()::BIGINT AS total,
       (count(*) OVER () - (row_number() OVER (ORDER BY first_row_id) - 1))::BIGINT AS remaining,
       s.suggestion
FROM q LEFT JOIN s USING ({key})"""


REPO_QUEUE_REMAINING = _remaining_queue("repo_hits", "full_name", "repo")
USER_QUEUE_REMAINING = _remaining_queue("user_hits", "login", "user")


def _reviewed(table: str, key: str, kind: str) -> str:
    cur = _decided(table, key, kind, normalise=True)
    return f"""WITH cur AS {cur},
c AS (SELECT {key}, count(DISTINCT finalized_language) + max(CASE WHEN finalized_language IS NULL THEN 1 ELSE 0 END) AS nf,
             count(DISTINCT detected_language) + max(CASE WHEN detected_language IS NULL THEN 1 ELSE 0 END) AS nd,
             max(detected_language) AS only_d
      FROM cur GROUP BY {key}),
a AS (SELECT entity AS {key}, typed_language AS typed FROM {_NEWEST.format(kind=kind, stage="conflict")})
SELECT cur.row_id, cur.{key}, cur.keep_resource,
       CASE WHEN c.nf > 1 AND c.nd = 1 THEN c.only_d
            WHEN c.nf > 1 AND a.{key} IS NOT NULL THEN a.typed
            ELSE cur.finalized_language END AS finalized_language
FROM cur JOIN c USING ({key}) LEFT JOIN a USING ({key})"""


REPO_REVIEWED = _reviewed("repo_hits", "full_name", "repo")
USER_REVIEWED = _reviewed("user_hits", "login", "user")

# Evidence columns shown to the reviewer: output name -> hit column.
_EVIDENCE_COLUMNS = {"urls": "html_url", "descriptions": "description",
                     "natural_languages": "natural_language",
                     "detected_languages": "detected_language", "queries": "search_query",
                     "terms": "search_term", "sources": "search_term_source"}


def _evidence(columns: dict[str, str]) -> str:
    lists = ",\n".join(
        f"{name} AS (SELECT full_name, list(v ORDER BY o) AS a FROM ("
        f"SELECT full_name, {col} AS v, min(row_id) AS o FROM repo_hits "
        f"GROUP BY full_name, {col}) GROUP BY full_name)"
        for name, col in columns.items())
    joins = " ".join(f"JOIN {name} USING (full_name)" for name in columns)
    picks = ", ".join(f"{name}.a AS {name}" for name in columns)
    return f"""WITH q AS {_QUEUE}, s AS {_suggestions('repo_hits')},
{lists}
SELECT q.full_name, q.position, q.total, s.suggestion, {picks}
FROM q JOIN s USING (full_name) {joins}"""


# Per queued repository: its place in the queue, a suggestion and its evidence.
REVIEW_EVIDENCE = _evidence(_EVIDENCE_COLUMNS)

# The same for users.
USER_REVIEW_EVIDENCE = _evidence({
    "urls": "html_url", "types": "type", "bios": "bio", "locations": "location",
    "natural_languages": "natural_language", "detected_languages": "detected_language", "queries": "search_query",
    "terms": "search_term", "sources": "search_term_source",
}).replace("repo_hits", "user_hits").replace("full_name", "login")

# What remains in each language once all decisions are applied.
LANGUAGES_LEFT = " UNION ALL ".join(f"""
SELECT '{kind}' AS entity_kind, h.search_term_source, nullif(r.finalized_language, 'None') AS language,
       count(DISTINCT r.{key}) AS entities, count(*) AS hits
FROM ({reviewed}) r JOIN {table} h USING (row_id) WHERE coalesce(r.keep_resource, true) GROUP BY ALL"""
    for kind, key, table, reviewed in (("repo", "full_name", "repo_hits", REPO_REVIEWED),
                                       ("user", "login", "user_hits", USER_REVIEWED)))

# The state of the review at the end of every day with answers, worked out for each entity and day.
ANSWERED_DAYS = """WITH a AS (
  SELECT entity_kind, entity, seq, nullif(accept_answer, 'None') AS accept, nullif(typed_language, 'None') AS typed,
         decided_at::DATE AS day
  FROM language_decisions WHERE stage = 'queue' AND entity_kind IN ('repo', 'user')),
hits AS (SELECT 'repo' AS entity_kind, full_name AS entity, finalized_language, detected_language, natural_language FROM repo_hits
         UNION ALL SELECT 'user', login, finalized_language, detected_language, natural_language FROM user_hits),
entities AS (SELECT entity_kind, entity, bool_or(nullif(finalized_language, 'None') IS NULL) AS unsettled,
                    bool_or(nullif(detected_language, 'None') IS NOT NULL OR nullif(natural_language, 'None') IS NOT NULL) AS suggested
             FROM hits GROUP BY ALL),
days AS (SELECT entity_kind, day, count(*) AS answers FROM a GROUP BY ALL),
latest AS (SELECT d.entity_kind, d.day, a.entity, max(a.seq) AS seq
           FROM days d JOIN a ON a.entity_kind = d.entity_kind AND a.day <= d.day GROUP BY ALL),
answered AS (SELECT l.entity_kind, l.day, count(*) AS decided,
                    count_if(CASE WHEN a.accept = 'n' THEN a.typed IS NULL ELSE NOT e.suggested END) AS still_open,
                    count_if(e.unsettled) AS were_open
             FROM latest l JOIN a USING (entity_kind, entity, seq) JOIN entities e USING (entity_kind, entity) GROUP BY ALL)
SELECT entity_kind, d.day, answers, coalesce(decided, 0) AS decided,
       (SELECT count_if(unsettled) FROM entities e WHERE e.entity_kind = d.entity_kind)
       + coalesce(still_open - were_open, 0) AS remaining
FROM days d LEFT JOIN answered USING (entity_kind, day)"""

# The review queue ordered by hits per repository, most first, ties by first unsettled row.
REVIEW_QUEUE_BY_SIZE = f"""WITH q AS {_QUEUE},
sizes AS (SELECT full_name, count(*) AS hits FROM repo_hits GROUP BY full_name)
SELECT q.full_name, s.hits, q.first_row_id,
       (row_number() OVER (ORDER BY s.hits DESC, q.first_row_id) - 1)::BIGINT AS position
FROM q JOIN sizes s ON q.full_name = s.full_name"""

# Distinct repositories by search term, and what became of them.
TERM_YIELDS = f"""WITH hits AS (SELECT search_term_source, search_term, full_name, true AS now FROM repo_hits
              UNION SELECT search_term_source, search_term, full_name, false FROM repo_hits_prior),
refused AS (SELECT entity FROM {_NEWEST.format(kind='repo', stage='queue')} WHERE keep_answer = 'n'),
facts AS (SELECT *, full_name IN (SELECT full_name FROM repo_hits_prior) AS known,
                 full_name IN (SELECT full_name FROM repo_hits) AS current,
                 full_name IN (SELECT entity FROM refused) AS dropped,
                 count(*) FILTER (now) OVER (PARTITION BY full_name) AS finders FROM hits)
SELECT search_term_source, search_term, count(*) FILTER (now) AS found, count(*) FILTER (now AND NOT known) AS fresh,
       count(*) FILTER (now AND finders = 1) AS only_here, count(*) FILTER (now AND dropped) AS dropped,
       count(*) FILTER (NOT now AND NOT current) AS gone
FROM facts GROUP BY ALL"""

# Suggested languages beside the reviewers' newest answers.
OUTCOMES = " UNION ALL ".join(f"""SELECT *, entities / sum(entities) OVER (PARTITION BY suggestion) AS share FROM (
  SELECT '{kind}' AS entity_kind, suggestion,
         nullif(CASE WHEN accept_answer = 'n' THEN typed_language ELSE suggestion END, 'None') AS answer, count(*) AS entities
  FROM {_suggestions(table).replace('full_name', key)} s JOIN {_NEWEST.format(kind=kind, stage='queue')} d ON d.entity = s.{key}
  GROUP BY ALL)""" for kind, key, table in (("repo", "full_name", "repo_hits"), ("user", "login", "user_hits")))
