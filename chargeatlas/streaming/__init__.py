"""Structured Streaming jobs on the station feed.

Records are never dropped for arriving late, and results are independent of arrival order,
micro-batch boundaries and restarts.
"""
