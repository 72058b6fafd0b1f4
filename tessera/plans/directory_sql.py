"""Reference SQL (DuckDB dialect) stating what the directory jobs return.

Each constant runs over the stored tables registered as views under their own
names; the tests compare it with the Spark job of the same meaning.
"""

# Python's str.isspace set: ASCII controls \t-\r, \x1c-\x1f, \x85 and every
# Unicode separator (NBSP, the   block, line and paragraph separators).
_SPACE = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x{85}\\p{Z}]"

# Committee members stripped, then the role markers deleted in this order.
ROLE_MARKERS_STRIPPED = f"""SELECT row_id,
  replace(replace(replace(replace(
    regexp_replace(committee_member, '^{_SPACE}+|{_SPACE}+$', '', 'g'),
    '(ex officio)', ''), '(Chair)', ''), 'ex officio)', ''), '(Chair', '') AS cleaned
FROM staff_directory"""

# Rows whose name and committee member differ, null never equal.
NAME_MISMATCHES = """SELECT row_id, name, committee_member FROM staff_directory
WHERE name IS NULL OR committee_member IS NULL OR name <> committee_member"""

# The roster view: committee rows with the member copied into name.
ROSTER_COLUMNS = """SELECT row_id, committee_title, committee_member, committee_member AS name
FROM staff_directory WHERE committee_member IS NOT NULL"""

# Research area and committee of each row as two (variable, value) rows.
AFFILIATIONS_UNPIVOTED = """SELECT row_id, variable, value, name, description, url,
       research_url, research_description, committee_member FROM (
  SELECT *, 'research_area' AS variable, research_area AS value FROM staff_directory
  UNION ALL
  SELECT *, 'committee_title' AS variable, committee_title AS value FROM staff_directory)"""

# One person node per name: first non-null description and url in row order.
PERSON_NODES = """SELECT name AS id, name AS label, 0::BIGINT AS bipartite,
       first(description ORDER BY row_id) FILTER (WHERE description IS NOT NULL) AS description,
       first(url ORDER BY row_id) FILTER (WHERE url IS NOT NULL) AS url
FROM staff_directory WHERE name IS NOT NULL GROUP BY name"""

_GROUP_ROWS = """(SELECT row_id, research_area AS value, 'research_area' AS variable,
        research_description, research_url FROM staff_directory WHERE research_area IS NOT NULL
 UNION ALL
 SELECT row_id, committee_title, 'committee_title', research_description, research_url
 FROM staff_directory WHERE committee_title IS NOT NULL)"""

# One group node per (value, variable) with its first non-null area fields.
GROUP_NODES = f"""SELECT value AS id, variable, value AS label, 1::BIGINT AS bipartite,
  first(research_description ORDER BY row_id) FILTER (WHERE research_description IS NOT NULL)
    AS research_description,
  first(research_url ORDER BY row_id) FILTER (WHERE research_url IS NOT NULL) AS research_url
FROM {_GROUP_ROWS} GROUP BY value, variable"""

_LINKS = """(SELECT DISTINCT name AS source, g AS target FROM (
   SELECT name, research_area AS g FROM staff_directory
   UNION ALL SELECT name, committee_title FROM staff_directory)
 WHERE name IS NOT NULL AND g IS NOT NULL)"""

# Distinct person-group links.
AFFILIATION_EDGES = f"SELECT source, target FROM {_LINKS}"

# People linked by the number of distinct groups both belong to.
PERSON_PROJECTION = f"""SELECT a.source, b.source AS target, count(*) AS weight
FROM {_LINKS} a JOIN {_LINKS} b ON a.target = b.target AND a.source < b.source
GROUP BY a.source, b.source"""

# Person and group nodes merged by id: group writes come after all persons,
# in (value, variable) order, and overwrite only the fields they carry.
MERGED_NODES = f"""WITH p AS ({PERSON_NODES}),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY variable DESC) AS rn
                     FROM ({GROUP_NODES})) WHERE rn = 1)
SELECT coalesce(g.id, p.id) AS id,
       CASE WHEN g.id IS NOT NULL THEN 1 ELSE 0 END::BIGINT AS bipartite,
       p.description, p.url, g.variable, g.research_description, g.research_url
FROM p FULL OUTER JOIN g ON p.id = g.id"""

# People with a profile joined to the committee rows naming them, one-sided rows kept.
PEOPLE_WITH_COMMITTEES = """WITH people AS (
  SELECT DISTINCT name, description, url, research_area, research_url, research_description
  FROM staff_directory WHERE url IS NOT NULL),
linked AS (SELECT DISTINCT name, committee_member, committee_title
           FROM staff_directory WHERE committee_member IS NOT NULL)
SELECT coalesce(p.name, l.name) AS name, p.description, p.url, p.research_area, p.research_url,
       p.research_description, l.committee_member, l.committee_title
FROM people p FULL OUTER JOIN linked l ON p.name = l.name"""

# The newest reviewer decision per directory row.
_LATEST_DECISION = """(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY seq DESC) AS rn
  FROM directory_decisions) WHERE rn = 1)"""

# Corrected names on mismatched rows that have a corrected name.
NAMES_CORRECTED = f"""SELECT row_id,
       CASE WHEN fix THEN corrected_name ELSE name END AS name,
       CASE WHEN fix THEN corrected_name ELSE committee_member END AS committee_member,
       fix AS corrected
FROM (SELECT s.row_id, s.name, s.committee_member, d.corrected_name,
             coalesce((s.name IS NULL OR s.committee_member IS NULL
                       OR s.name <> s.committee_member) AND d.corrected_name IS NOT NULL,
                      false) AS fix
      FROM staff_directory s LEFT JOIN {_LATEST_DECISION} d ON s.row_id = d.row_id)"""

# Research areas with the reviewer's additions appended as typed.
AREAS_APPENDED = f"""SELECT s.row_id,
       CASE WHEN d.additional_areas IS NULL THEN s.research_area
            WHEN s.research_area IS NULL THEN d.additional_areas
            ELSE s.research_area || ', ' || d.additional_areas END AS research_area
FROM staff_directory s LEFT JOIN {_LATEST_DECISION} d ON s.row_id = d.row_id"""

_DIRECTORY_TEXT = ["name", "description", "url", "research_area", "research_url",
                   "research_description", "committee_member", "committee_title"]

# The first five rows by row_id, every cell as text.
FIRST_ROWS_AS_TEXT = ("SELECT CAST(row_id AS VARCHAR) AS row_id, " + ", ".join(_DIRECTORY_TEXT)
                      + " FROM staff_directory ORDER BY staff_directory.row_id NULLS LAST LIMIT 5")

# The directory after a CSV round trip: empty strings come back as null.
DIRECTORY_FROM_CSV = ("SELECT row_id, " + ", ".join(f"nullif({c}, '') AS {c}" for c in _DIRECTORY_TEXT)
                      + " FROM staff_directory")

# The whole corrected directory: name corrections on mismatched rows and
# appended research areas, both tested on each row's original values.
CORRECTED_DIRECTORY = f"""SELECT s.row_id,
  CASE WHEN fix THEN d.corrected_name ELSE s.name END AS name,
  s.description, s.url,
  CASE WHEN d.additional_areas IS NULL THEN s.research_area
       WHEN s.research_area IS NULL THEN d.additional_areas
       ELSE s.research_area || ', ' || d.additional_areas END AS research_area,
  s.research_url, s.research_description,
  CASE WHEN fix THEN d.corrected_name ELSE s.committee_member END AS committee_member,
  s.committee_title
FROM (SELECT *, row_id AS rid FROM staff_directory) s
LEFT JOIN {_LATEST_DECISION} d ON s.rid = d.row_id
CROSS JOIN LATERAL (SELECT coalesce((s.name IS NULL OR s.committee_member IS NULL
                                     OR s.name <> s.committee_member)
                                    AND d.corrected_name IS NOT NULL, false) AS fix)"""

# Per person: number of co-members and total shared-group weight (zeros when isolated).
PROJECTION_DEGREES = f"""WITH e AS ({PERSON_PROJECTION}),
ends AS (SELECT source AS id, weight FROM e UNION ALL SELECT target, weight FROM e),
sums AS (SELECT id, count(*) AS degree, sum(weight) AS strength FROM ends GROUP BY id)
SELECT p.id, coalesce(s.degree, 0)::BIGINT AS degree, coalesce(s.strength, 0)::BIGINT AS strength
FROM (SELECT DISTINCT name AS id FROM staff_directory WHERE name IS NOT NULL) p
LEFT JOIN sums s ON p.id = s.id"""

# Nodes and edges of the exported graphs; characters that XML cannot hold are U+FFFD from the start.
EXPORTED_ELEMENTS = r"""WITH s AS (
  SELECT row_id, regexp_replace(COLUMNS(* EXCLUDE (row_id)), '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', chr(65533), 'g')
  FROM staff_directory),
people AS (SELECT name AS id, arg_min(description, row_id) FILTER (description IS NOT NULL) AS description,
                  arg_min(url, row_id) FILTER (url IS NOT NULL) AS url
           FROM s WHERE name IS NOT NULL GROUP BY name),
member AS (SELECT row_id, name, research_area AS id, 'research_area' AS variable, research_description, research_url FROM s
           UNION ALL
           SELECT row_id, name, committee_title, 'committee_title', research_description, research_url FROM s),
kinds AS (SELECT id, variable, arg_min(research_description, row_id) FILTER (research_description IS NOT NULL) AS research_description,
                 arg_min(research_url, row_id) FILTER (research_url IS NOT NULL) AS research_url
          FROM member WHERE id IS NOT NULL GROUP BY id, variable),
groups AS (SELECT * FROM kinds QUALIFY row_number() OVER (PARTITION BY id ORDER BY variable DESC) = 1),
links AS (SELECT DISTINCT name, id FROM member WHERE name IS NOT NULL AND id IS NOT NULL)
SELECT 'affiliations' AS document, 'node' AS element, coalesce(p.id, g.id) AS source, NULL AS target, NULL::BIGINT AS weight,
       CASE WHEN g.id IS NULL THEN 0 ELSE 1 END::BIGINT AS bipartite, description, url, variable, research_description, research_url
FROM people p FULL JOIN groups g ON p.id = g.id
UNION ALL SELECT 'affiliations', 'edge', name, id, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM links
UNION ALL SELECT 'projection', 'node', id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM people
UNION ALL SELECT 'projection', 'edge', a.name, b.name, count(*), NULL, NULL, NULL, NULL, NULL, NULL
          FROM links a JOIN links b ON a.id = b.id AND a.name < b.name GROUP BY a.name, b.name"""

# Groups of the published graph, in which all missing affiliations are the group 'nan'.
GROUP_WEIGHTS = """WITH links AS (
  SELECT name, coalesce(research_area, 'nan') AS "group" FROM staff_directory
  UNION SELECT name, coalesce(committee_title, 'nan') FROM staff_directory),
sizes AS (SELECT "group", count(*) AS members FROM links WHERE name IS NOT NULL GROUP BY "group"),
weighed AS (SELECT "group", members, members * (members - 1) // 2 AS pair_weight FROM sizes)
SELECT *, pair_weight / nullif(sum(pair_weight) OVER (), 0) AS share FROM weighed"""

# Rows whose name and committee member still disagree after the decisions so far.
DIRECTORY_QUEUE = f"""WITH open AS (
  SELECT s.*, d.additional_areas FROM staff_directory s LEFT JOIN {_LATEST_DECISION} d USING (row_id)
  WHERE coalesce(s.name <> s.committee_member, true) AND d.corrected_name IS NULL)
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position, count(*) OVER () AS total,
       count(*) OVER () - row_number() OVER (ORDER BY row_id) + 1 AS remaining, name, committee_member, url,
       CASE WHEN additional_areas IS NULL THEN research_area
            WHEN research_area IS NULL THEN additional_areas
            ELSE research_area || ', ' || additional_areas END AS research_area, research_url
FROM open"""

# Person-group links before and after the reviewers' corrections.
LINK_CHANGES = rf"""WITH fixed AS (
  SELECT s.*, d.additional_areas, CASE WHEN coalesce(s.name <> s.committee_member, true)
         THEN coalesce(d.corrected_name, s.name) ELSE s.name END AS person
  FROM staff_directory s LEFT JOIN {_LATEST_DECISION} d USING (row_id)),
was AS (SELECT name AS person, research_area AS "group" FROM staff_directory UNION SELECT name, committee_title FROM staff_directory),
areas AS (SELECT person, regexp_replace(unnest(string_split(additional_areas, ',')), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS area FROM fixed),
now AS (SELECT person, research_area AS "group" FROM fixed UNION SELECT person, committee_title FROM fixed
        UNION SELECT person, area FROM areas WHERE area <> '')
SELECT person, "group", CASE WHEN bool_and(now) THEN 'added' WHEN bool_or(now) THEN 'kept' ELSE 'removed' END AS change
FROM (SELECT *, false AS now FROM was UNION ALL SELECT *, true FROM now)
WHERE person IS NOT NULL AND "group" IS NOT NULL GROUP BY ALL"""
