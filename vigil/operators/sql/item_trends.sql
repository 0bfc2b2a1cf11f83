SELECT itemid, value_kind, make_timestamp((clock - clock % 3600) * 1000000) AS hour,
       count(*) AS num, min(value) AS value_min, avg(value) AS value_avg, max(value) AS value_max
FROM {raw} r
GROUP BY itemid, value_kind, clock - clock % 3600
