"""Reference SQL (DuckDB dialect) stating what the feature-profile jobs return.

Each constant runs over the stored tables registered as views under their own
names; the tests compare it with the Spark job of the same meaning.
"""

from tessera.tables import CATALOGUE_COLUMNS

# Every catalogue cell of every record as (classification, column_name, value).
_CELLS = """(UNPIVOT (SELECT * EXCLUDE (record_id) FROM serial_records)
 ON COLUMNS(* EXCLUDE (classification)) INTO NAME column_name VALUE value)"""

# Distinct non-blank cell texts per corpus and column, with their counts.
CELL_VALUE_COUNTS = f"""SELECT classification, column_name, value, count(*) AS count
FROM {_CELLS} WHERE value NOT IN ('', ' ')
GROUP BY classification, column_name, value"""

# Non-blank cells per corpus and column; every pair present, 0 included.
CELL_NON_NULL_COUNTS = f"""WITH corpora AS (SELECT DISTINCT classification FROM serial_records),
columns AS (SELECT unnest({CATALOGUE_COLUMNS!r}) AS column_name),
counted AS (SELECT classification, column_name, count(*) AS n FROM {_CELLS}
            WHERE value NOT IN ('', ' ') GROUP BY classification, column_name)
SELECT c.classification, k.column_name, coalesce(n, 0) AS non_null
FROM corpora c CROSS JOIN columns k
LEFT JOIN counted d ON d.classification IS NOT DISTINCT FROM c.classification
                   AND d.column_name = k.column_name"""

# Records with cells exactly '' or ' ' turned into null.
BLANKS_AS_NULL = "SELECT record_id, " + ", ".join(
    f"CASE WHEN {c} IN ('', ' ') THEN NULL ELSE {c} END AS {c}"
    for c in ["classification", *CATALOGUE_COLUMNS]) + " FROM serial_records"

# Numbered menu answers mapped to feature categories.
MENU_CATEGORIES = """SELECT seq, CASE menu_answer WHEN '1' THEN 'well suited for categorical'
  WHEN '2' THEN 'could be categorical' WHEN '3' THEN 'too many for categorical' END AS category
FROM feature_decisions"""

# The 'tw' profile with its columns prefixed.
TW_PROFILE_PREFIXED = """SELECT column_name, row_id AS tw_row_id, corpus AS tw_corpus,
       unique_values AS tw_unique_values, category AS tw_category
FROM column_profiles WHERE corpus = 'tw'"""

# The two corpora's profiles paired by column name.
PROFILES_PAIRED = """SELECT t.column_name, t.unique_values AS tw_unique_values,
       t.category AS tw_category, s.unique_values AS serials_unique_values,
       s.category AS serials_category
FROM column_profiles t JOIN column_profiles s ON t.column_name IS NOT DISTINCT FROM s.column_name
WHERE t.corpus = 'tw' AND s.corpus = 'serials'
  AND t.unique_values IS NOT NULL AND s.unique_values IS NOT NULL"""

# The paired profiles with empty decision columns added.
PROFILES_WITH_DECISION_COLUMNS = f"""SELECT *, NULL::BOOLEAN AS keep_feature,
       NULL::VARCHAR AS feature_type FROM ({PROFILES_PAIRED})"""

# Each profiled column name resolved to its first mapped record column.
FIRST_MAPPED_COLUMN = """SELECT p.column_name, (
  SELECT m.column_name FROM column_mapping m
  WHERE m.cleaned_column_name = p.column_name ORDER BY m.row_id LIMIT 1) AS record_column
FROM (SELECT DISTINCT column_name FROM column_profiles WHERE column_name IS NOT NULL) p"""

# The newest decision per feature applied to the paired profiles.
FEATURE_DECISIONS_APPLIED = f"""WITH d AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY seq DESC) AS rn
  FROM feature_decisions) WHERE rn = 1)
SELECT p.*,
  CASE WHEN d.seq IS NULL THEN NULL ELSE coalesce(d.keep_answer = 'y', false) END AS keep_feature,
  CASE WHEN d.keep_answer = 'y' THEN CASE d.side_answer
         WHEN 'tw' THEN p.tw_category WHEN 'serials' THEN p.serials_category
         WHEN '' THEN CASE d.menu_answer WHEN '1' THEN 'well suited for categorical'
                                         WHEN '2' THEN 'could be categorical'
                                         WHEN '3' THEN 'too many for categorical' END
       END END AS feature_type
FROM ({PROFILES_PAIRED}) p LEFT JOIN d ON p.column_name = d.column_name"""

# Decisions applied to disputed columns only (categories differ, null counting as different).
RECONCILED_FEATURES = f"""SELECT column_name, tw_unique_values, tw_category, serials_unique_values,
       serials_category,
       CASE WHEN disputed THEN keep_feature END AS keep_feature,
       CASE WHEN disputed THEN feature_type END AS feature_type
FROM (SELECT *, (tw_category IS NULL OR serials_category IS NULL
                 OR tw_category <> serials_category) AS disputed
      FROM ({FEATURE_DECISIONS_APPLIED}))"""

# Non-blank cells of the features that the newest decisions keep; the record columns are unpivoted first.
REVIEWED_CELLS = f"""WITH newest AS (
  SELECT * FROM feature_decisions QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY seq DESC) = 1),
kept AS (
  SELECT DISTINCT t.column_name AS feature,
         CASE d.side_answer WHEN 'tw' THEN t.category WHEN 'serials' THEN s.category
              WHEN '' THEN CASE d.menu_answer WHEN '1' THEN 'well suited for categorical'
                                              WHEN '2' THEN 'could be categorical'
                                              WHEN '3' THEN 'too many for categorical' END END AS feature_type
  FROM column_profiles t JOIN column_profiles s ON t.column_name = s.column_name AND t.corpus = 'tw' AND s.corpus = 'serials'
  JOIN newest d ON d.column_name = t.column_name AND d.keep_answer = 'y'
  WHERE t.unique_values IS NOT NULL AND s.unique_values IS NOT NULL),
mapped AS (SELECT cleaned_column_name AS feature, arg_min(column_name, row_id) AS record_column
           FROM column_mapping GROUP BY cleaned_column_name),
cells AS (UNPIVOT (SELECT record_id, classification, {', '.join(CATALOGUE_COLUMNS)} FROM serial_records)
          ON {', '.join(CATALOGUE_COLUMNS)} INTO NAME record_column VALUE value)
SELECT record_id, classification, feature, feature_type, value
FROM kept JOIN mapped USING (feature) JOIN cells USING (record_column)
WHERE value NOT IN ('', ' ')"""

# Chances that records drawn from one corpus or from both have equal cells.
COLUMN_OVERLAPS = """WITH cells AS (
  UNPIVOT (SELECT * EXCLUDE (record_id) FROM serial_records) ON COLUMNS(* EXCLUDE (classification)) INTO NAME column_name VALUE v),
counts AS (SELECT column_name, v, count(*) FILTER (classification = 'third_world_serials')::DOUBLE AS a,
                  count(*) FILTER (classification = 'sampled_serials')::DOUBLE AS b
           FROM cells WHERE v NOT IN ('', ' ') GROUP BY ALL),
chances AS (SELECT column_name, sum(a * (a - 1)) / nullif(sum(a) * (sum(a) - 1), 0) AS same_tw,
                   sum(b * (b - 1)) / nullif(sum(b) * (sum(b) - 1), 0) AS same_serials,
                   sum(a * b) / nullif(sum(a) * sum(b), 0) AS "cross" FROM counts GROUP BY column_name)
SELECT *, 2 * "cross" / nullif(same_tw + same_serials, 0) AS overlap FROM chances"""
