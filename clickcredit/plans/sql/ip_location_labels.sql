WITH ips AS (SELECT DISTINCT ip FROM pageviews WHERE ip IS NOT NULL),
loc AS (SELECT s.*, g.country, g.province, g.city, '(' || g.country || ',' || g.province || ',' || g.city || ')' AS location FROM (SELECT x.*, CASE WHEN regexp_full_match(x.ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})') AND TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) <= 255 THEN TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) * 16777216 + TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) * 65536 + TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) * 256 + TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) END AS ip_value FROM ips x) s LEFT JOIN ip_ranges r ON s.ip_value BETWEEN r.ip_start AND r.ip_end LEFT JOIN geo_names g ON g.country_id = r.country_id AND g.province_id = r.province_id AND g.city_id = r.city_id)
SELECT ip, country, province, city, location FROM loc
