SELECT objectid AS triggerid,
       count(*) FILTER (WHERE r_eventid IS NULL) AS open,
       count(*) FILTER (WHERE r_clock IS NOT NULL) AS resolved,
       coalesce(sum(r_clock - clock) FILTER (WHERE r_clock IS NOT NULL), 0) AS total_seconds,
       max(r_clock - clock) FILTER (WHERE r_clock IS NOT NULL) AS max_seconds,
       min(clock) AS first_clock
FROM problem
WHERE source = 0 AND object = 0
GROUP BY objectid
