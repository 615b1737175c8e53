SELECT * FROM country_revenue
