SELECT count(*) AS total, count(DISTINCT metric_class) AS classes, count(DISTINCT hostid) AS hosts
FROM (SELECT itemid, clock, arg_max(metric_class, (ns, value_kind)) AS metric_class,
             arg_max(hostid, (ns, value_kind)) AS hostid
      FROM {classified} c WHERE clock > 1796083200 - 86400 GROUP BY itemid, clock) s
