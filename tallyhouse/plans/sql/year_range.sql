SELECT * FROM year_range
