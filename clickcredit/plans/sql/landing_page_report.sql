WITH pv AS (SELECT *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts FROM (SELECT DISTINCT * FROM pageviews)),
tk AS (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(visit_date, '[0-9]{14}') THEN try_strptime(visit_date, '%Y%m%d%H%M%S') END AS visit_ts FROM (SELECT DISTINCT * FROM touches)) WHERE adid IS NOT NULL AND uid IS NOT NULL AND visit_ts IS NOT NULL),
seconds AS (SELECT adid, uid, visit_ts, lead(visit_ts) OVER (PARTITION BY adid, uid ORDER BY visit_ts) AS next_ts FROM (SELECT DISTINCT adid, uid, visit_ts FROM tk)),
visits AS (SELECT s.adid, s.uid, s.visit_ts, count(*) AS pages, date_diff('second', s.visit_ts, min(p.conv_ts)) AS wait FROM seconds s JOIN pv p ON p.adid = s.adid AND p.uid = s.uid
  AND p.conv_ts >= s.visit_ts AND p.conv_ts <= s.visit_ts + INTERVAL 30 MINUTE AND (s.next_ts IS NULL OR p.conv_ts < s.next_ts) GROUP BY s.adid, s.uid, s.visit_ts)
SELECT t.adid, regexp_extract(t.lp, '^[^?#]*') AS landing_page, count(*) AS clicks, count(v.pages) AS arrived, count(*) FILTER (v.pages = 1) AS bounced, median(v.wait)::DOUBLE AS median_wait
FROM tk t LEFT JOIN visits v ON v.adid = t.adid AND v.uid = t.uid AND v.visit_ts = t.visit_ts GROUP BY ALL
