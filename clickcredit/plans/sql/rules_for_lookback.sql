SELECT * FROM conv_rules WHERE status = 1 AND convday = 7
