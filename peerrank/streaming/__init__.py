"""Structured Streaming jobs that incrementally update stored tables as inputs land.

No watermark is used because corrections can arrive months late and must all be applied. Micro-batch
merges are idempotent and order-independent. Combined with checkpointing, this means a restart
neither loses nor duplicates data.
"""
