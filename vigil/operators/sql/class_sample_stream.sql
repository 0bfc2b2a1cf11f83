SELECT itemid, clock, hostid, host, item_name, units, metric_class, value_kind, value, value_uint,
       make_timestamp(clock * 1000000) AS ts, CAST(make_timestamp(clock * 1000000) AS DATE) AS day
FROM {classified} c
QUALIFY row_number() OVER (PARTITION BY itemid, clock ORDER BY ns DESC, value_kind DESC) = 1
