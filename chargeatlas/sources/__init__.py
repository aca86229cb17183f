"""Readers that parse landing tables, files and API responses into typed rows."""
