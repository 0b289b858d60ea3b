"""Structured Streaming jobs over the source feeds and the pricing model's responses.

Rows can arrive weeks late or be redelivered at any time, and none may be dropped or double-counted. The
jobs therefore set no watermark and keep their state on disk in RocksDB. Results are independent of
micro-batch boundaries, arrival order and restarts.
"""
