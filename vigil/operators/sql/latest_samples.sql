SELECT * FROM (
  SELECT itemid, arg_max(clock, (clock, ns)) AS clock,
         CAST(arg_max(value, (clock, ns)) AS DECIMAL(38,4)) AS value, 'float' AS value_kind
  FROM history WHERE clock > 1796083200 - 600
  GROUP BY itemid ORDER BY itemid LIMIT 1000)
UNION ALL
SELECT * FROM (
  SELECT itemid, arg_max(clock, (clock, ns)) AS clock,
         CAST(arg_max(value, (clock, ns)) AS DECIMAL(38,4)) AS value, 'uint' AS value_kind
  FROM history_uint WHERE clock > 1796083200 - 600
  GROUP BY itemid ORDER BY itemid LIMIT 1000)
