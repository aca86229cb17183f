"""Datasets for the dashboard's charts and tiles, derived from the marts."""
