SELECT (SELECT count(DISTINCT hostid) FROM {classified} c WHERE clock > 1796083200 - 86400) AS hosts_24h,
       (SELECT count(*) FROM (SELECT DISTINCT itemid, clock, ns FROM
            (SELECT itemid, clock, ns FROM history UNION ALL SELECT itemid, clock, ns FROM history_uint) u
            WHERE clock > 1796083200 - 86400) d) AS samples_24h,
       (SELECT count(*) FROM {classified} c WHERE metric_class = 'cpu' AND value > 80) AS cpu_peaks,
       (SELECT count(DISTINCT hostid) FROM {classified} c WHERE metric_class = 'disk' AND value > 85) AS critical_disk_hosts,
       make_timestamp(CAST(1796083200 AS BIGINT) * 1000000) AS report_time
