"""Reference SQL (DuckDB dialect) stating what the lending-graph jobs return.

Each constant runs over the stored tables registered as views under their own
names; the tests compare it with the Spark job of the same meaning.
"""

# Rows per (member, item), repeated deliveries included.
LOAN_GROUP_SIZES = """SELECT member_id, item_uri, count(*) AS size
FROM loan_events GROUP BY member_id, item_uri"""

# Borrowers per item in event order, all and by first appearance.
BORROWERS_IN_ORDER = """WITH every AS (
  SELECT item_uri, list(member_id ORDER BY event_id) AS members
  FROM loan_events GROUP BY item_uri),
firsts AS (
  SELECT item_uri, member_id, min(event_id) AS first
  FROM loan_events GROUP BY item_uri, member_id),
distinct_lists AS (
  SELECT item_uri, list(member_id ORDER BY first) AS distinct_members
  FROM firsts GROUP BY item_uri)
SELECT e.item_uri, e.members, d.distinct_members
FROM every e JOIN distinct_lists d ON e.item_uri IS NOT DISTINCT FROM d.item_uri"""

# Positions of each item's rows in event order.
_POSITIONS = """(SELECT item_uri, member_id,
        row_number() OVER (PARTITION BY item_uri ORDER BY event_id) AS pos
 FROM loan_events WHERE item_uri IS NOT NULL)"""

# Ordered position pairs (i < j) per item, counted per (source, target, item).
ORDERED_PAIRS = f"""SELECT a.member_id AS source, b.member_id AS target, a.item_uri,
       count(*) AS counts
FROM {_POSITIONS} a JOIN {_POSITIONS} b ON a.item_uri = b.item_uri AND a.pos < b.pos
GROUP BY a.member_id, b.member_id, a.item_uri"""

# One undirected edge per member pair; the largest (source, target, item) row wins.
MEMBER_NETWORK = f"""SELECT least(source, target) AS source, greatest(source, target) AS target,
       item_uri, counts
FROM (SELECT *, row_number() OVER (
        PARTITION BY least(source, target), greatest(source, target)
        ORDER BY source DESC, target DESC, item_uri DESC) AS rn
      FROM ({ORDERED_PAIRS}))
WHERE rn = 1"""

# Members linked by the number of distinct items both borrowed.
MEMBER_PROJECTION = """WITH l AS (
  SELECT DISTINCT item_uri, member_id FROM loan_events
  WHERE item_uri IS NOT NULL AND member_id IS NOT NULL)
SELECT a.member_id AS source, b.member_id AS target, count(*) AS weight
FROM l a JOIN l b ON a.item_uri = b.item_uri AND a.member_id < b.member_id
GROUP BY a.member_id, b.member_id"""

# Member and item nodes; each node's attribute comes from its latest event.
LENDING_NODES = """WITH m AS (
  SELECT member_id AS id, member_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY event_id DESC) AS rn
    FROM loan_events) WHERE rn = 1),
i AS (
  SELECT item_uri AS id, item_title AS title FROM (
    SELECT *, row_number() OVER (PARTITION BY item_uri ORDER BY event_id DESC) AS rn
    FROM loan_events) WHERE rn = 1)
SELECT coalesce(i.id, m.id) AS id,
       CASE WHEN i.id IS NOT NULL THEN 'books' ELSE 'members' END AS "group",
       CASE WHEN i.id IS NOT NULL THEN 1 ELSE 0 END::BIGINT AS bipartite,
       m.name, i.title
FROM m FULL OUTER JOIN i ON m.id = i.id"""

# Member-item edges; attributes from the pair's latest event.
LENDING_EDGES = """SELECT member_id, item_uri, event_type, start_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id, item_uri ORDER BY event_id DESC) AS rn
  FROM loan_events) WHERE rn = 1"""

# Attribute map of each event, null attributes left out.
EVENT_ATTRIBUTE_MAPS = """SELECT event_id, map_from_entries(list_filter(
  [{'k': 'name', 'v': member_name}, {'k': 'title', 'v': item_title},
   {'k': 'type', 'v': event_type}, {'k': 'branch', 'v': branch}],
  lambda x: x.v IS NOT NULL)) AS attrs
FROM loan_events"""

# Each lending event once (its deliveries are identical copies).
DISTINCT_EVENTS = """SELECT event_id, member_id, member_name, item_uri, item_title, event_type,
       start_date, end_date, branch, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM loan_events) WHERE rn = 1"""
