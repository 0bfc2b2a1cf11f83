SELECT count(*) FILTER (WHERE status = 0) AS active, count(*) FILTER (WHERE status = 1) AS inactive
FROM hosts
WHERE flags = 0
