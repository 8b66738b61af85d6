WITH pv AS (SELECT row_number() OVER () AS rid, *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts FROM pageviews),
tk AS (SELECT *, CASE WHEN regexp_full_match(visit_date, '[0-9]{14}') THEN try_strptime(visit_date, '%Y%m%d%H%M%S') END AS visit_ts FROM touches),
cand AS (SELECT a.adid, a.uid, a.conv_ts, max(t.visit_ts) AS last_ts FROM (SELECT DISTINCT adid, uid, conv_ts FROM pv WHERE adid IS NOT NULL AND uid IS NOT NULL AND conv_ts IS NOT NULL) a JOIN tk t ON t.adid = a.adid AND t.uid = a.uid AND t.visit_ts < a.conv_ts GROUP BY a.adid, a.uid, a.conv_ts), cred AS (SELECT s.*, t.visit_ts, t.iid, t.ua AS touch_ua, t.ref, t.lp, t.keyword, t.ip AS touch_ip, t.location AS touch_location FROM pv s JOIN cand c ON c.adid = s.adid AND c.uid = s.uid AND c.conv_ts = s.conv_ts JOIN tk t ON t.adid = s.adid AND t.uid = s.uid AND t.visit_ts = c.last_ts)
SELECT conv_ts, visit_ts, adid, uid, url, ip, sid, iid, touch_ua AS ua, ref FROM cred WHERE conv_ts::DATE - visit_ts::DATE <= 1
