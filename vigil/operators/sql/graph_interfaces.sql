SELECT f.interfaceid, coalesce(f.ip, '') AS ip, coalesce(f.dns, '') AS dns,
       coalesce(f.port, '') AS port, f.type, f.main,
       CASE WHEN f.hostid IN (
         SELECT h.hostid FROM hosts h WHERE h.flags = 0 AND h.status IN (0, 1)
           AND EXISTS (SELECT 1 FROM interface i WHERE i.hostid = h.hostid AND i.main = 1
                         AND i.ip IS NOT NULL AND i.ip <> '')) THEN f.hostid END AS linked_hostid
FROM interface f
