SELECT DISTINCT CASE WHEN calcindex LIKE 'CL%' THEN 'click' ELSE lower(calcindex) END AS kind, CASE WHEN calcindex LIKE 'CL%' THEN url || '}{' || right(calcindex, length(advertiser_id) + 2) || '{}' || advertiser_id ELSE url || '{}' || advertiser_id END AS packed, convday FROM conv_rules WHERE status = 1 AND url IS NOT NULL AND (calcindex IN ('PV', 'UV', 'CV') OR calcindex LIKE 'CL%') AND (CASE WHEN calcindex LIKE 'CL%' THEN url || '}{' || right(calcindex, length(advertiser_id) + 2) || '{}' || advertiser_id ELSE url || '{}' || advertiser_id END) IS NOT NULL
