SELECT country, province, city, country_id, province_id, city_id FROM geo_names
