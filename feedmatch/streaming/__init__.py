"""Continuous reconciliation of feeds that land over time."""
