WITH per_class AS (
  SELECT host, metric_class, CAST(sum(t) AS HUGEINT) AS t, count(*) AS n
  FROM (SELECT host, metric_class, clock,
               sum(CAST(CAST(value AS DECIMAL(24,4)) * 10000 AS DECIMAL(28,0))) AS t
        FROM {classified} c WHERE clock > 1796083200 - 86400
        GROUP BY host, metric_class, clock) pc
  GROUP BY host, metric_class)
SELECT host,
       coalesce(max(CASE WHEN metric_class = 'cpu' THEN sign(t) * ((2 * abs(t) + 100 * n) // (200 * n)) / 100.0 END), 0.0) AS cpu,
       coalesce(max(CASE WHEN metric_class = 'memory' THEN sign(t) * ((2 * abs(t) + 100 * n) // (200 * n)) / 100.0 END), 0.0) AS memory,
       coalesce(max(CASE WHEN metric_class = 'disk' THEN sign(t) * ((2 * abs(t) + 100 * n) // (200 * n)) / 100.0 END), 0.0) AS disk
FROM per_class
GROUP BY host
ORDER BY cpu DESC, host
