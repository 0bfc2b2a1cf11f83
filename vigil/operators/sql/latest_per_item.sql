SELECT itemid, arg_max(clock, (clock, ns)) AS clock,
       CAST(arg_max(value, (clock, ns)) AS DECIMAL(38,4)) AS value
FROM history
WHERE clock > 1796083200 - 600
GROUP BY itemid
ORDER BY itemid
LIMIT 1000
