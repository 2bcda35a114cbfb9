"""Incremental table updates from purchase streams.

Purchases can arrive arbitrarily late, so no watermarks are used and no rows are dropped.
Streaming state is stored off-heap in RocksDB and checkpointed alongside its table.
"""
