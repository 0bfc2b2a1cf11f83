SELECT host, itemid, item_name, clock, ns, ts, value
FROM {classified} c
WHERE metric_class = 'cpu' AND value > 80
ORDER BY clock DESC, itemid DESC, ns DESC
LIMIT 30
