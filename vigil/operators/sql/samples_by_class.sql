SELECT hostid, host, itemid, item_name, key_, units, value_type, metric_class, value_kind, clock, ns,
       ts, value, value_uint
FROM {classified} c
WHERE clock > 1796083200 - 86400
