SELECT host, band, count(*) AS samples
FROM (SELECT host, CASE WHEN value < 20 THEN 'idle' WHEN value <= 50 THEN 'healthy'
                        WHEN value <= 80 THEN 'attention' WHEN value <= 95 THEN 'critical'
                        ELSE 'saturated' END AS band
      FROM {classified} c WHERE metric_class = 'cpu') b
GROUP BY host, band
