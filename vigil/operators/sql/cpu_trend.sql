SELECT host,
       CAST(round(CAST(f AS DECIMAL(24,4)), 2) AS DOUBLE) AS first_cpu,
       CAST(round(CAST(l AS DECIMAL(24,4)), 2) AS DOUBLE) AS last_cpu,
       CAST(round(CAST(l AS DECIMAL(24,4)) - CAST(f AS DECIMAL(24,4)), 2) AS DOUBLE) AS difference,
       CASE WHEN CAST(l AS DECIMAL(24,4)) > CAST(f AS DECIMAL(24,4)) THEN 'rising'
            WHEN CAST(l AS DECIMAL(24,4)) < CAST(f AS DECIMAL(24,4)) THEN 'falling'
            ELSE 'stable' END AS trend
FROM (SELECT host, arg_min(value, (clock, itemid, ns)) AS f, arg_max(value, (clock, itemid, ns)) AS l
      FROM {classified} c WHERE clock > 1796083200 - 21600 AND metric_class = 'cpu'
      GROUP BY host) g
ORDER BY difference DESC, host
