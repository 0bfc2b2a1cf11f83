SELECT DISTINCT itemid, clock, ns, value, CAST(NULL AS DECIMAL(20,0)) AS value_uint, 'float' AS value_kind
FROM history
UNION ALL
SELECT DISTINCT itemid, clock, ns, CAST(value AS DOUBLE) AS value, value AS value_uint, 'uint' AS value_kind
FROM history_uint
