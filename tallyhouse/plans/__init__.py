"""Warehouse jobs that transform the feed into sales, dimensions, facts and reports."""
