SELECT interfaceid, hostid, coalesce(ip, '') AS ip, coalesce(dns, '') AS dns,
       coalesce(port, '') AS port, type, main
FROM interface
