SELECT clock, ns, itemid, ts, value
FROM {classified} c
WHERE host = 'core-gw-01' AND metric_class = 'cpu' AND clock > 1796083200 - 3600
ORDER BY clock DESC, itemid DESC, ns DESC
LIMIT 60
