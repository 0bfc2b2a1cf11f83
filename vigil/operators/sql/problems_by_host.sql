SELECT r.hostid, r.host, p.severity, count(DISTINCT p.eventid) AS problems, max(p.clock) AS latest_clock
FROM problem p
JOIN (SELECT DISTINCT f.triggerid, h.hostid, h.host FROM trigger_functions f
      JOIN host_items i ON i.itemid = f.itemid JOIN hosts h ON h.hostid = i.hostid) r
  ON r.triggerid = p.objectid
WHERE p.source = 0 AND p.object = 0 AND p.r_eventid IS NULL
GROUP BY r.hostid, r.host, p.severity
