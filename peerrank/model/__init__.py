"""Sector outperformance classifier: training data, fitting, tuning and feature importance."""
