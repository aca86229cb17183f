"""Data quality: raw layer profiling, row validation and reconciliation of totals."""
