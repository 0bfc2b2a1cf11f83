SELECT host, sign(t) * ((2 * abs(t) + 100 * n) // (200 * n)) / 100.0 AS avg_cpu,
       'ALERT: SUSTAINED HIGH CPU!' AS alert, n AS samples
FROM (SELECT host, count(*) AS n,
             CAST(sum(CAST(CAST(value AS DECIMAL(24,4)) * 10000 AS DECIMAL(28,0))) AS HUGEINT) AS t
      FROM {classified} c WHERE clock > 1796083200 - 3600 AND metric_class = 'cpu'
      GROUP BY host) g
WHERE t > 700000 * n AND n > 30
