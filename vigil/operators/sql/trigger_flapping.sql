WITH ev AS (
  SELECT DISTINCT eventid, objectid AS triggerid, clock, value
  FROM event_log WHERE source = 0 AND object = 0),
chg AS (
  SELECT triggerid, clock - clock % 3600 AS hour, value,
         lag(value) OVER (PARTITION BY triggerid ORDER BY clock, eventid) AS prev
  FROM ev)
SELECT triggerid, make_timestamp(hour * 1000000) AS hour, count(*) AS events,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> value) AS changes
FROM chg
GROUP BY triggerid, hour
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> value) >= 5
