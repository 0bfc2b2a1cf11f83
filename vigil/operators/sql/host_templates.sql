SELECT DISTINCT l.hostid, l.templateid, t.host AS template_name
FROM (SELECT hostid, unnest(templateids) AS templateid FROM hosts) l
JOIN hosts t ON t.hostid = l.templateid
