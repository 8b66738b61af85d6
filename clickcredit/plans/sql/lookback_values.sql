SELECT DISTINCT CASE WHEN calcindex LIKE 'CL%' THEN 'click' ELSE calcindex END AS kind, convday FROM conv_rules WHERE status = 1 AND convday IS NOT NULL
