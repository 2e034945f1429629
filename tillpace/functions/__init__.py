"""Scalar column expressions: time of day, exact decimal division, name and status tests."""
