SELECT hostid, map_from_entries(list({'k': tag, 'v': value} ORDER BY tag)) AS tags
FROM (SELECT t.hostid, t.tag, max(t.value COLLATE "C") AS value
      FROM host_tag t JOIN hosts h ON h.hostid = t.hostid AND h.flags = 0 AND h.status IN (0, 1)
      WHERE t.value IS NOT NULL
      GROUP BY t.hostid, t.tag) x
GROUP BY hostid
