"""Structured Streaming jobs that process files as they land.

Responses can land days after they were fetched, with no upper bound on the delay, so no job sets
a watermark: it would drop late data. State that grows with the data is stored per key in RocksDB,
on executor disks and in the checkpoint directory, so a micro-batch only accesses its own keys.
"""
