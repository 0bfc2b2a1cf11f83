WITH latest AS (
  SELECT * FROM (
    SELECT itemid, arg_max(clock, (clock, ns)) AS clock, arg_max(ns, (clock, ns)) AS ns,
           round(CAST(arg_max(value, (clock, ns)) AS DOUBLE), 4) AS value, 'float' AS value_kind
    FROM history WHERE clock > 1796083200 - 600
    GROUP BY itemid ORDER BY itemid LIMIT 1000)
  UNION ALL
  SELECT * FROM (
    SELECT itemid, arg_max(clock, (clock, ns)) AS clock, arg_max(ns, (clock, ns)) AS ns,
           CAST(arg_max(value, (clock, ns)) AS DOUBLE) AS value, 'uint' AS value_kind
    FROM history_uint WHERE clock > 1796083200 - 600
    GROUP BY itemid ORDER BY itemid LIMIT 1000)),
best AS (
  SELECT * FROM latest
  QUALIFY row_number() OVER (PARTITION BY itemid, clock ORDER BY value_kind DESC) = 1)
SELECT CAST(itemid AS VARCHAR) || '_' || CAST(clock AS VARCHAR) AS sample_key, itemid, clock,
       value, value_kind,
       itemid IN (SELECT itemid FROM host_items WHERE flags = 0 AND status = 0) AS linked
FROM best
