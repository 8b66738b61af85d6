SELECT conversion_id, advertiser_id, calcindex, url, CASE WHEN url IS NULL THEN 'null' ELSE 'invalid' END AS reason FROM conv_rules WHERE status = 1 AND (url IS NULL OR TRY(regexp_full_match('', url)) IS NULL)
