"""Daily snapshots and change history, which a full refresh of the station table would lose."""
