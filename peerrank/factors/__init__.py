"""Accounting and price factors, and the monthly panel that combines them."""
