SELECT itemid, hostid, name, key_, value_type, coalesce(units, '') AS units, status
FROM host_items
WHERE flags = 0 AND status = 0
