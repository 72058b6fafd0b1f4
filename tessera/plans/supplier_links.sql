-- Supplier pairs sharing parts, weighted by the number of shared parts.
WITH links AS (
    SELECT DISTINCT l_partkey, l_suppkey FROM lineitem
    WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
)
SELECT a.l_suppkey AS source, b.l_suppkey AS target, count(*)::BIGINT AS weight
FROM links a JOIN links b ON a.l_partkey = b.l_partkey AND a.l_suppkey < b.l_suppkey
GROUP BY 1, 2
