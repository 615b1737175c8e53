"""Column expressions for dates, money, names and CSV fields."""
