"""Structured Streaming jobs over the price feed and the filing feed.

Every job keeps its state in a checkpoint folder (exactly-once restarts),
writes each micro-batch's changed keys into a Parquet table with
partition-replacing merges, and can be driven to the end of the available
input with an ``availableNow`` trigger.
"""
