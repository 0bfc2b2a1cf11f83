SELECT i.hostid, h.host, i.itemid, i.key_, count(*) AS samples,
       count(*) FILTER (WHERE s.value = 1) AS up,
       count(*) FILTER (WHERE s.value = 0) AS down,
       count(*) FILTER (WHERE s.value NOT IN (0, 1)) AS other,
       CASE WHEN count(*) FILTER (WHERE s.value IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE s.value = 1) / count(*) FILTER (WHERE s.value IN (0, 1)) END
         AS availability
FROM (SELECT DISTINCT itemid, clock, ns, value FROM history_uint WHERE clock > 1796083200 - 86400) s
JOIN host_items i ON i.itemid = s.itemid
JOIN hosts h ON h.hostid = i.hostid AND h.status = 0 AND h.flags = 0
WHERE i.status = 0 AND i.flags = 0 AND i.value_type = 3
  AND (i.key_ IN ('agent.ping', 'icmpping') OR i.key_ LIKE 'icmpping[%')
GROUP BY i.hostid, h.host, i.itemid, i.key_
