"""Evaluate predicted probabilities of sector outperformance against realized outcomes.

A predictions table has the columns ticker, call_date, sector, pred_prob, realized_return and
actual_class, whether it comes from this library's backtest or from an external model.
"""
