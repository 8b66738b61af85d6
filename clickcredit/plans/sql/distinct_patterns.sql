WITH dp AS (SELECT DISTINCT CASE WHEN calcindex LIKE 'CL%' THEN 'click' ELSE calcindex END AS kind, url, advertiser_id, CASE WHEN calcindex LIKE 'CL%' THEN right(calcindex, length(advertiser_id) + 2) END AS eventid, convday FROM conv_rules WHERE status = 1 AND url IS NOT NULL)
SELECT kind, url, advertiser_id, eventid, convday FROM dp
