SELECT eventid, objectid AS triggerid, clock, severity, name,
       row_number() OVER (ORDER BY severity DESC, clock DESC, eventid DESC) AS rank
FROM problem
WHERE source = 0
ORDER BY severity DESC, clock DESC, eventid DESC
