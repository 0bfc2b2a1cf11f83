SELECT h.hostid, h.host, s.itemid, i.name AS item_name, i.key_, COALESCE(i.units, '') AS units,
       i.value_type,
       CASE WHEN lower(i.name) LIKE '%disk%' OR lower(i.name) LIKE '%fs%' THEN 'disk'
            WHEN lower(i.name) LIKE '%memory%' OR lower(i.name) LIKE '%ram%'
                 OR lower(i.name) LIKE '%available%' THEN 'memory'
            WHEN lower(i.name) LIKE '%cpu%' OR lower(i.name) LIKE '%processor%' THEN 'cpu'
       END AS metric_class,
       s.value_kind, s.clock, s.ns, make_timestamp(s.clock * 1000000) AS ts, s.value, s.value_uint
FROM (SELECT DISTINCT itemid, clock, ns, value, CAST(NULL AS DECIMAL(20,0)) AS value_uint,
             'float' AS value_kind FROM history
      UNION ALL
      SELECT DISTINCT itemid, clock, ns, CAST(value AS DOUBLE), value, 'uint' FROM history_uint) s
JOIN host_items i ON i.itemid = s.itemid AND i.status = 0 AND i.flags = 0
JOIN hosts h ON h.hostid = i.hostid AND h.flags = 0 AND h.status IN (0, 1)
WHERE EXISTS (SELECT 1 FROM interface f WHERE f.hostid = h.hostid AND f.main = 1
                AND f.ip IS NOT NULL AND f.ip <> '')
  AND (lower(i.name) LIKE '%disk%' OR lower(i.name) LIKE '%fs%' OR lower(i.name) LIKE '%memory%'
       OR lower(i.name) LIKE '%ram%' OR lower(i.name) LIKE '%available%'
       OR lower(i.name) LIKE '%cpu%' OR lower(i.name) LIKE '%processor%')
