"""Structured Streaming jobs over the rating feed, the search log and incoming requests.

Each job takes ``(spark, data_dir)`` and a ``StreamRun``, processes all new input, and returns its result table.
No job sets a watermark, because duplicates must be detected and late events counted no matter how late they arrive.
State is therefore kept on disk in RocksDB.
"""
