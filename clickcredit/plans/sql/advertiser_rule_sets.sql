WITH dp AS (SELECT DISTINCT CASE WHEN calcindex LIKE 'CL%' THEN 'click' ELSE calcindex END AS kind, url, advertiser_id, CASE WHEN calcindex LIKE 'CL%' THEN right(calcindex, length(advertiser_id) + 2) END AS eventid, convday FROM conv_rules WHERE status = 1 AND url IS NOT NULL),
rp AS (SELECT kind, advertiser_id, eventid, url, convday, (row_number() OVER (PARTITION BY kind, advertiser_id, eventid ORDER BY convday ASC NULLS LAST, strlen(url) DESC, url))::INTEGER AS rank FROM dp)
SELECT kind, advertiser_id, eventid, list({'url': url, 'convday': convday} ORDER BY rank) AS patterns, count(*)::INTEGER AS n FROM rp GROUP BY kind, advertiser_id, eventid
