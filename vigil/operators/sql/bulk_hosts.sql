SELECT hostid, host, name, status FROM hosts WHERE flags = 0 AND status IN (0, 1)
