SELECT host, band, count(*) AS samples
FROM (SELECT host, CASE WHEN 100 - CAST(value AS DECIMAL(24,4)) > 50 THEN 'healthy'
                        WHEN 100 - CAST(value AS DECIMAL(24,4)) >= 30 THEN 'acceptable'
                        ELSE 'critical' END AS band
      FROM {classified} c WHERE metric_class = 'memory' AND units = '%') b
GROUP BY host, band
