SELECT host, band, count(*) AS samples
FROM (SELECT host, CASE WHEN value < 70 THEN 'ok' WHEN value <= 85 THEN 'cleanup'
                        ELSE 'critical' END AS band
      FROM {classified} c WHERE metric_class = 'disk' AND units = '%') b
GROUP BY host, band
