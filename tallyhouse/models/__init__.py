"""Forecasting, clustering and scoring models fitted to sales data."""
