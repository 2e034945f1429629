"""Multi-step plans: minute rollups, the minute series backfill, backtests, rankings and models."""
