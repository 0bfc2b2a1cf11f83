SELECT DISTINCT eventid, objectid AS triggerid, clock, value, severity
FROM event_log
WHERE source = 0 AND object = 0 AND clock > 1796083200 - 604800
ORDER BY clock DESC, eventid DESC
LIMIT 2000
