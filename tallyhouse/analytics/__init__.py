"""Analytics on cleaned sales: revenue, products, customers and reps.

Most analyses pre-aggregate sales by day, month or quarter. Subsequent window partitions then hold
one row per period, regardless of how many sales a customer, product or rep has.
"""
