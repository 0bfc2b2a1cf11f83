SELECT itemid, clock, ns, value_kind, value
FROM {classified} c
WHERE clock >= 1796083200 - 30 * 86400
