SELECT s.ip, s.ip_value, r.country_id, r.province_id, r.city_id, r.operator FROM (SELECT ip, CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})') AND TRY_CAST(regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) <= 255 THEN TRY_CAST(regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) * 16777216 + TRY_CAST(regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) * 65536 + TRY_CAST(regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) * 256 + TRY_CAST(regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) END AS ip_value FROM (SELECT DISTINCT ip FROM pageviews WHERE ip IS NOT NULL)) s LEFT JOIN ip_ranges r ON s.ip_value BETWEEN r.ip_start AND r.ip_end
