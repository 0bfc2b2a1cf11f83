SELECT count(*) AS samples
FROM (SELECT DISTINCT itemid, clock, ns FROM history_uint WHERE clock > 1796083200 - 86400) d
