SELECT country_id, country_name, region FROM countries LEFT JOIN regions USING (country_name)
