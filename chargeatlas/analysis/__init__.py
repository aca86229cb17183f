"""Analyses beyond the dashboard: year, city and connector breakdowns and approximate statistics."""
