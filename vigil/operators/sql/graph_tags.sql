SELECT DISTINCT t.hostid, t.tag, coalesce(t.value, '') AS value
FROM host_tag t JOIN hosts h ON h.hostid = t.hostid
WHERE h.flags = 0 AND h.status = 0
  AND EXISTS (SELECT 1 FROM interface i WHERE i.hostid = h.hostid AND i.main = 1
                AND i.ip IS NOT NULL AND i.ip <> '')
