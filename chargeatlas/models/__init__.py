"""Warehouse models: three staging views over the raw tables and six downstream marts."""
