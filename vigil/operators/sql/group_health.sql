WITH w AS (SELECT * FROM {classified} c WHERE clock > 1796083200 - 86400),
st AS (
  SELECT host, metric_class,
         CASE WHEN (metric_class = 'cpu' AND t > 700000 * n) OR (metric_class = 'memory' AND t > 800000 * n)
                   OR (metric_class = 'disk' AND t > 850000 * n) THEN 'alert' ELSE 'ok' END AS status
  FROM (SELECT host, metric_class, count(*) AS n,
               CAST(sum(CAST(CAST(value AS DECIMAL(24,4)) * 10000 AS DECIMAL(28,0))) AS HUGEINT) AS t
        FROM w GROUP BY host, metric_class) g),
ids AS (SELECT DISTINCT hostid, host FROM w),
mem AS (SELECT DISTINCT m.hostid, m.groupid, g.name AS group_name FROM hosts_groups m
        JOIN hstgrp g ON g.groupid = m.groupid)
SELECT mem.groupid, mem.group_name, st.metric_class, count(DISTINCT mem.hostid) AS hosts,
       count(DISTINCT mem.hostid) FILTER (WHERE st.status = 'alert') AS alert_hosts
FROM mem JOIN ids ON ids.hostid = mem.hostid JOIN st ON st.host = ids.host
GROUP BY mem.groupid, mem.group_name, st.metric_class
