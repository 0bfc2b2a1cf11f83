SELECT DISTINCT m.hostid, m.groupid
FROM hosts_groups m
JOIN hstgrp g ON g.groupid = m.groupid
JOIN hosts h ON h.hostid = m.hostid AND h.flags = 0 AND h.status IN (0, 1)
WHERE m.hostid <> 0
  AND EXISTS (SELECT 1 FROM interface i WHERE i.hostid = h.hostid AND i.main = 1
                AND i.ip IS NOT NULL AND i.ip <> '')
