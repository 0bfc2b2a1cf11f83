SELECT itemid, clock, ns, host, metric_class, value, units, ts
FROM {classified} c
ORDER BY itemid, clock, ns
LIMIT 5
