SELECT DISTINCT l.hostid, l.templateid, t.host AS template_name
FROM (SELECT hostid, unnest(templateids) AS templateid FROM hosts) l
JOIN hosts t ON t.hostid = l.templateid
JOIN hosts h ON h.hostid = l.hostid AND h.flags = 0 AND h.status IN (0, 1)
WHERE EXISTS (SELECT 1 FROM interface i WHERE i.hostid = h.hostid AND i.main = 1
                AND i.ip IS NOT NULL AND i.ip <> '')
