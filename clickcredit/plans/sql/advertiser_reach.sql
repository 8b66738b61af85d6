WITH days AS (SELECT DISTINCT adid, uid, (CASE WHEN regexp_full_match(visit_date, '[0-9]{14}') THEN try_strptime(visit_date, '%Y%m%d%H%M%S') END)::DATE AS day FROM touches WHERE adid IS NOT NULL AND uid IS NOT NULL AND CASE WHEN regexp_full_match(visit_date, '[0-9]{14}') THEN try_strptime(visit_date, '%Y%m%d%H%M%S') END IS NOT NULL),
first_days AS (SELECT adid, uid, min(day) AS day FROM days GROUP BY ALL),
shown AS (SELECT DISTINCT adid, day FROM days)
SELECT s.adid, s.day, count(DISTINCT d.uid) FILTER (d.day = s.day) AS reach_1, count(DISTINCT d.uid) FILTER (d.day > s.day - 7) AS reach_7, count(DISTINCT d.uid) AS reach_30,
  (SELECT count(*) FROM first_days f WHERE f.adid = s.adid AND f.day = s.day) AS new_visitors
FROM shown s JOIN days d ON d.adid = s.adid AND d.day BETWEEN s.day - 29 AND s.day GROUP BY s.adid, s.day
