"""Structured Streaming jobs that update tables as events, orders and order lines arrive.

Duplicate and late records can arrive with unbounded delay, so no job uses a watermark. State grows
with the number of distinct keys and is stored in RocksDB.
"""
