SELECT g.groupid, g.name,
       coalesce(list_sort(list(m.hostid) FILTER (WHERE m.hostid IS NOT NULL)), []::BIGINT[]) AS host_ids
FROM hstgrp g LEFT JOIN hosts_groups m ON m.groupid = g.groupid
GROUP BY g.groupid, g.name
