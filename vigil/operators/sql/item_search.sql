SELECT itemid, name, key_
FROM host_items
WHERE status = 0 AND lower(name) LIKE '%cpu%'
ORDER BY itemid
LIMIT 10
