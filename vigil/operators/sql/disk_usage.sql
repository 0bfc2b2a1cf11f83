SELECT host, item_name,
       sign(t) * ((2 * abs(t) + 100 * n) // (200 * n)) / 100.0 AS avg_value,
       CAST(round(CAST(mx AS DECIMAL(24,4)), 2) AS DOUBLE) AS max_value,
       CASE WHEN CAST(mx AS DECIMAL(24,4)) > 85 THEN 'critical'
            WHEN CAST(mx AS DECIMAL(24,4)) > 70 THEN 'alert' ELSE 'ok' END AS status
FROM (SELECT host, item_name, count(*) AS n, max(value) AS mx,
             CAST(sum(CAST(CAST(value AS DECIMAL(24,4)) * 10000 AS DECIMAL(28,0))) AS HUGEINT) AS t
      FROM {classified} c WHERE clock > 1796083200 - 86400 AND metric_class = 'disk'
      GROUP BY host, item_name) g
ORDER BY max_value DESC, host, item_name
