SELECT host, item_name, count(*) AS samples, avg(value) AS avg_value
FROM {classified} c
WHERE metric_class = 'memory'
GROUP BY host, item_name
ORDER BY host COLLATE "C", item_name COLLATE "C"
LIMIT 10
