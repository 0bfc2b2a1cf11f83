SELECT it.itemid, it.name, it.key_, it.value_type, coalesce(it.units, '') AS units,
       CASE WHEN it.hostid IN (
         SELECT h.hostid FROM hosts h WHERE h.flags = 0 AND h.status IN (0, 1)
           AND EXISTS (SELECT 1 FROM interface i WHERE i.hostid = h.hostid AND i.main = 1
                         AND i.ip IS NOT NULL AND i.ip <> '')) THEN it.hostid END AS linked_hostid
FROM host_items it
WHERE it.flags = 0 AND it.status = 0
