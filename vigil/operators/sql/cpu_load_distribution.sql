SELECT host, band, count(*) AS samples
FROM (SELECT host, CASE WHEN value > 80 THEN 'critical' WHEN value > 60 THEN 'high'
                        WHEN value > 40 THEN 'medium' WHEN value > 20 THEN 'low' ELSE 'idle' END AS band
      FROM {classified} c WHERE clock > 1796083200 - 86400 AND metric_class = 'cpu') b
GROUP BY host, band
ORDER BY host, band
