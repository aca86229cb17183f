"""Batch jobs that load the raw layer, build the models and publish the dashboard."""
