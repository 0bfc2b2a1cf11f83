SELECT itemid, host, item_name, metric_class, clock, value
FROM (SELECT itemid, arg_max(host, (clock, ns, value_kind)) AS host,
             arg_max(item_name, (clock, ns, value_kind)) AS item_name,
             arg_max(metric_class, (clock, ns, value_kind)) AS metric_class,
             arg_max(clock, (clock, ns, value_kind)) AS clock,
             arg_max(value, (clock, ns, value_kind)) AS value
      FROM {classified} c
      WHERE metric_class IN ('memory', 'disk') AND units = '%'
      GROUP BY itemid) n
WHERE (metric_class = 'memory' AND 100 - CAST(value AS DECIMAL(24,4)) < 30)
   OR (metric_class = 'disk' AND value > 85)
