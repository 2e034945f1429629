"""Structured Streaming jobs: snapshots, trends, occupancy, the closing latch, open tabs, daily totals and ingestion."""
