SELECT 'interface.hostid' AS reference, count(*) AS rows, count(DISTINCT hostid) AS ids
FROM interface WHERE hostid NOT IN (SELECT hostid FROM hosts)
UNION ALL
SELECT 'host_tag.hostid', count(*), count(DISTINCT hostid) FROM host_tag
WHERE hostid NOT IN (SELECT hostid FROM hosts)
UNION ALL
SELECT 'hosts_groups.hostid', count(*), count(DISTINCT hostid) FROM hosts_groups
WHERE hostid NOT IN (SELECT hostid FROM hosts)
UNION ALL
SELECT 'host_items.hostid', count(*), count(DISTINCT hostid) FROM host_items
WHERE hostid NOT IN (SELECT hostid FROM hosts)
UNION ALL
SELECT 'hosts_groups.groupid', count(*), count(DISTINCT groupid) FROM hosts_groups
WHERE groupid NOT IN (SELECT groupid FROM hstgrp)
UNION ALL
SELECT 'trigger_functions.triggerid', count(*), count(DISTINCT triggerid) FROM trigger_functions
WHERE triggerid NOT IN (SELECT triggerid FROM triggers)
UNION ALL
SELECT 'trigger_functions.itemid', count(*), count(DISTINCT itemid) FROM trigger_functions
WHERE itemid NOT IN (SELECT itemid FROM host_items)
UNION ALL
SELECT 'history.itemid', count(*), count(DISTINCT itemid) FROM (
  SELECT DISTINCT itemid, clock, ns FROM history WHERE itemid NOT IN (SELECT itemid FROM host_items)) d
UNION ALL
SELECT 'history_uint.itemid', count(*), count(DISTINCT itemid) FROM (
  SELECT DISTINCT itemid, clock, ns FROM history_uint WHERE itemid NOT IN (SELECT itemid FROM host_items)) d
UNION ALL
SELECT 'problem.eventid', count(*), count(DISTINCT eventid) FROM problem
WHERE eventid NOT IN (SELECT eventid FROM event_log)
