"""Rank stocks against their sector peers with Spark.

Builds a monthly feature panel from landed accounting facts, daily quotes and filing documents,
trains a boosted-tree classifier of sector outperformance and evaluates it out of sample.
"""

__version__ = "0.1.0"
