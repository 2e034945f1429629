"""Intraday sales pacing for point-of-sale data, built on Spark DataFrames.

For every store and every instant asked for, the jobs in this package answer
how today compares with similar days at the same time of day and where the
day will end: guests, net revenue, average ticket, discounts, categories,
holiday-aware baselines, end-of-day projections, trends, occupancy and
rendered reports, in batch and as Structured Streaming jobs.
"""

from tillpace.config import PacingConfig

__all__ = ["PacingConfig"]
