SELECT make_timestamp((clock - clock % 3600) * 1000000) AS hour, severity,
       count(DISTINCT eventid) AS problems, count(DISTINCT objectid) AS triggers
FROM event_log
WHERE source = 0 AND object = 0 AND value = 1
GROUP BY clock - clock % 3600, severity
