SELECT 'node' AS kind, 'Host' AS label, count(*) AS total FROM hosts WHERE flags = 0 AND status IN (0, 1)
UNION ALL
SELECT 'node', 'Group', count(*) FROM hstgrp WHERE flags = 0
UNION ALL
SELECT 'node', 'Interface', count(*) FROM interface i JOIN hosts h ON h.hostid = i.hostid
  AND h.flags = 0 AND h.status IN (0, 1)
UNION ALL
SELECT * FROM (
  SELECT 'edge', 'member_of', count(*) AS total FROM (
    SELECT DISTINCT m.hostid, m.groupid FROM hosts_groups m
    JOIN hosts h ON h.hostid = m.hostid AND h.flags = 0 AND h.status IN (0, 1)
    JOIN hstgrp g ON g.groupid = m.groupid AND g.flags = 0) e) WHERE total > 0
UNION ALL
SELECT * FROM (
  SELECT 'edge', 'has_interface', count(*) AS total FROM interface i JOIN hosts h
    ON h.hostid = i.hostid AND h.flags = 0 AND h.status IN (0, 1)) WHERE total > 0
