SELECT i.itemid, i.hostid, h.host, i.name, i.value_type,
       CASE WHEN i.value_type = 0 THEN (SELECT max(clock) FROM history x WHERE x.itemid = i.itemid)
            ELSE (SELECT max(clock) FROM history_uint x WHERE x.itemid = i.itemid) END AS last_clock
FROM host_items i JOIN hosts h ON h.hostid = i.hostid AND h.status = 0 AND h.flags = 0
WHERE i.status = 0 AND i.flags = 0 AND i.value_type IN (0, 3)
  AND coalesce(CASE WHEN i.value_type = 0 THEN (SELECT max(clock) FROM history x WHERE x.itemid = i.itemid)
                    ELSE (SELECT max(clock) FROM history_uint x WHERE x.itemid = i.itemid) END, 0)
      <= 1796083200 - 3600
