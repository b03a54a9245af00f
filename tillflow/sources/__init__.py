"""Readers: stored tables, shop-hour CSV files, landing file bodies and reports."""
