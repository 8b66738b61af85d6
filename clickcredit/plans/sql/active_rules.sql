SELECT * FROM conv_rules WHERE status = 1
