SELECT host, avg(value) AS avg_cpu, min(value) AS min_cpu, max(value) AS max_cpu, count(*) AS samples
FROM {classified} c
WHERE host = 'core-gw-01' AND metric_class = 'cpu'
GROUP BY host
