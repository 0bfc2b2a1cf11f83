WITH RECURSIVE links AS (
  SELECT DISTINCT l.hostid, l.templateid
  FROM (SELECT hostid, unnest(templateids) AS templateid FROM hosts) l
  JOIN hosts t ON t.hostid = l.templateid),
walk(hostid, templateid, depth) AS (
  SELECT hostid, templateid, 1 FROM links
  UNION
  SELECT w.hostid, l.templateid, w.depth + 1
  FROM walk w JOIN links l ON l.hostid = w.templateid
  WHERE w.depth < (SELECT count(*) FROM links))
SELECT w.hostid, w.templateid, t.host AS template_name, CAST(min(w.depth) AS INTEGER) AS depth
FROM walk w JOIN hosts t ON t.hostid = w.templateid
WHERE w.hostid <> w.templateid
GROUP BY w.hostid, w.templateid, t.host
