SELECT host, avg_cpu,
       CASE WHEN n <= 1 THEN 0.0
            WHEN k0 > 0 AND (2 * k0 - 1) * (2 * k0 - 1) * e > 4 * a THEN (k0 - 1) / 100.0
            WHEN (2 * k0 + 1) * (2 * k0 + 1) * e <= 4 * a THEN (k0 + 1) / 100.0
            ELSE k0 / 100.0 END AS stddev_cpu
FROM (SELECT host, n, avg_cpu,
             CAST(n AS HUGEINT) * q - t * t AS a,
             CAST(10000 AS HUGEINT) * n * (n - 1) AS e,
             CAST(floor(coalesce(sd, 0) * 100 + 0.5) AS HUGEINT) AS k0
      FROM (SELECT host, count(*) AS n, avg(value) AS avg_cpu, stddev_samp(value) AS sd,
                   CAST(sum(CAST(CAST(value AS DECIMAL(24,4)) * 10000 AS DECIMAL(28,0))) AS HUGEINT) AS t,
                   CAST(sum(CAST(CAST(CAST(value AS DECIMAL(24,4)) * 10000 AS DECIMAL(28,0)) AS HUGEINT)
                            * CAST(CAST(CAST(value AS DECIMAL(24,4)) * 10000 AS DECIMAL(28,0)) AS HUGEINT)) AS HUGEINT) AS q
            FROM {classified} c WHERE clock > 1796083200 - 86400 AND metric_class = 'cpu'
            GROUP BY host) g) h
ORDER BY avg_cpu DESC, host
