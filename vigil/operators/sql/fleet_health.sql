SELECT host, metric_class,
       sign(t) * ((2 * abs(t) + 100 * n) // (200 * n)) / 100.0 AS avg_value,
       CAST(round(CAST(mn AS DECIMAL(24,4)), 2) AS DOUBLE) AS min_value,
       CAST(round(CAST(mx AS DECIMAL(24,4)), 2) AS DOUBLE) AS max_value,
       n AS samples,
       CASE WHEN (metric_class = 'cpu' AND t > 700000 * n) OR (metric_class = 'memory' AND t > 800000 * n)
                 OR (metric_class = 'disk' AND t > 850000 * n) THEN 'alert' ELSE 'ok' END AS status
FROM (SELECT host, metric_class, count(*) AS n, min(value) AS mn, max(value) AS mx,
             CAST(sum(CAST(CAST(value AS DECIMAL(24,4)) * 10000 AS DECIMAL(28,0))) AS HUGEINT) AS t
      FROM {classified} c WHERE clock > 1796083200 - 86400
      GROUP BY host, metric_class) g
ORDER BY host, metric_class
