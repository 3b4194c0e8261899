"""Structured Streaming jobs that incrementally update features and forecasts between batch runs.

They produce the same results as the batch jobs. None uses a watermark, because late data must always be
included; run them with the RocksDB state store, as configured by ``build_session``.
"""
