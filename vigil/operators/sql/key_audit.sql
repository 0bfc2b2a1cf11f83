SELECT 'Host' AS label, CAST(hostid AS VARCHAR) AS key, count(*) AS occurrences FROM hosts GROUP BY hostid HAVING count(*) > 1
UNION ALL
SELECT 'Group', CAST(groupid AS VARCHAR), count(*) FROM hstgrp GROUP BY groupid HAVING count(*) > 1
UNION ALL
SELECT 'Interface', CAST(interfaceid AS VARCHAR), count(*) FROM interface GROUP BY interfaceid HAVING count(*) > 1
UNION ALL
SELECT 'Item', CAST(itemid AS VARCHAR), count(*) FROM host_items GROUP BY itemid HAVING count(*) > 1
UNION ALL
SELECT 'Trigger', CAST(triggerid AS VARCHAR), count(*) FROM triggers GROUP BY triggerid HAVING count(*) > 1
UNION ALL
SELECT 'Event', CAST(eventid AS VARCHAR), count(*) FROM event_log GROUP BY eventid HAVING count(*) > 1
UNION ALL
SELECT 'Problem', CAST(eventid AS VARCHAR), count(*) FROM problem GROUP BY eventid HAVING count(*) > 1
UNION ALL
SELECT 'Sample', CAST(itemid AS VARCHAR) || '_' || CAST(clock AS VARCHAR), count(*)
FROM (SELECT itemid, clock FROM history UNION ALL SELECT itemid, clock FROM history_uint) s
GROUP BY itemid, clock HAVING count(*) > 1
