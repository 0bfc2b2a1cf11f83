SELECT 'Host' AS label, count(*) AS total FROM hosts h
WHERE h.flags = 0 AND h.status IN (0, 1)
  AND EXISTS (SELECT 1 FROM interface i WHERE i.hostid = h.hostid AND i.main = 1
                AND i.ip IS NOT NULL AND i.ip <> '')
UNION ALL
SELECT 'Group', count(*) FROM hstgrp
UNION ALL
SELECT 'Interface', count(*) FROM interface
