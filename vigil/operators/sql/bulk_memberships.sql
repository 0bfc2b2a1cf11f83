SELECT DISTINCT m.hostid, m.groupid
FROM hosts_groups m
JOIN hosts h ON h.hostid = m.hostid AND h.flags = 0 AND h.status IN (0, 1)
JOIN hstgrp g ON g.groupid = m.groupid AND g.flags = 0
