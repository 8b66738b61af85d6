WITH pv AS (SELECT row_number() OVER () AS rid, *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts FROM pageviews),
tk AS (SELECT *, CASE WHEN regexp_full_match(visit_date, '[0-9]{14}') THEN try_strptime(visit_date, '%Y%m%d%H%M%S') END AS visit_ts FROM touches)
SELECT e.adid, e.uid, e.conv_ts, max(t.visit_ts) AS visit_ts FROM (SELECT DISTINCT adid, uid, conv_ts FROM pv) e JOIN tk t ON t.adid = e.adid AND t.uid = e.uid AND t.visit_ts < e.conv_ts GROUP BY e.adid, e.uid, e.conv_ts
