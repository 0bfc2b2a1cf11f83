SELECT clock, ns, itemid, ts, value, item_name
FROM {classified} c
WHERE host = 'core-gw-01' AND metric_class = 'cpu' AND clock > 1796083200 - 43200
ORDER BY clock, itemid, ns
LIMIT 720
