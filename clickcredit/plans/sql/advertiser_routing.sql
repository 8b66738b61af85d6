SELECT p.adid, CASE WHEN p.adid <> '' AND p.adid IN (SELECT adid FROM known_advertisers) THEN p.adid ELSE '0' END AS bucket FROM (SELECT DISTINCT adid FROM pageviews) p
