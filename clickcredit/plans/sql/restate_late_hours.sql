WITH tk AS (SELECT *, CASE WHEN regexp_full_match(visit_date, '[0-9]{14}') THEN try_strptime(visit_date, '%Y%m%d%H%M%S') END AS visit_ts FROM touches),
late AS (SELECT DISTINCT adid, uid, visit_ts FROM tk WHERE adid IS NOT NULL AND uid IS NOT NULL AND visit_ts IS NOT NULL AND strptime(dt, '%Y%m%d') + hr * INTERVAL 1 HOUR > date_trunc('hour', visit_ts) + INTERVAL 1 HOUR)
SELECT DISTINCT 'pageviews' AS source, e.dt, e.hr FROM (SELECT *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts FROM pageviews) e JOIN late l ON l.adid = e.adid AND l.uid = e.uid AND e.conv_ts > l.visit_ts AND e.conv_ts::DATE - l.visit_ts::DATE <= 1 UNION SELECT DISTINCT 'site_clicks' AS source, e.dt, e.hr FROM (SELECT *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts FROM site_clicks) e JOIN late l ON l.adid = e.adid AND l.uid = e.uid AND e.conv_ts > l.visit_ts AND e.conv_ts::DATE - l.visit_ts::DATE <= 1 UNION SELECT DISTINCT 'order_events' AS source, e.dt, e.hr FROM (SELECT *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts FROM order_events) e JOIN late l ON l.adid = e.adid AND l.uid = e.uid AND e.conv_ts > l.visit_ts AND e.conv_ts::DATE - l.visit_ts::DATE <= 1
