SELECT * FROM quarterly_revenue
