SELECT host, f AS first_cpu, l AS last_cpu,
       'CPU growing exponentially! From ' || CAST(f AS VARCHAR) || '% to ' || CAST(l AS VARCHAR) || '%' AS message
FROM (SELECT host, arg_min(value, (clock, itemid, ns)) AS f, arg_max(value, (clock, itemid, ns)) AS l
      FROM {classified} c WHERE clock > 1796083200 - 14400 AND metric_class = 'cpu'
      GROUP BY host) g
WHERE l > f * 1.5
