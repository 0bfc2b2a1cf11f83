WITH cpu AS (
  SELECT itemid, host, clock, ns, value,
         sum(CASE WHEN value <= 80 THEN 1 ELSE 0 END)
           OVER (PARTITION BY itemid ORDER BY clock, ns ROWS UNBOUNDED PRECEDING) AS grp
  FROM {classified} c WHERE metric_class = 'cpu')
SELECT itemid, min(host) AS host, min(clock) AS start_clock, max(clock) AS end_clock,
       count(*) AS samples, max(value) AS max_value
FROM cpu WHERE value > 80
GROUP BY itemid, grp
HAVING max(clock) - min(clock) > 600
