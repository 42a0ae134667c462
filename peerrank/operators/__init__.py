"""Reusable DataFrame operators over any (entity, time) panel.

An entity has at most one row per day, so its history is bounded by the date range and time series
operators use plain windows. Date and sector groups grow with the number of entities, so the
cross-sectional operators measure group sizes first and split groups too large for one task.
"""
