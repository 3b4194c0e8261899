"""Batch jobs, in pipeline order: ingest, extract, split, select, fill, train, forecast.

Each job writes to a caller-specified folder and never overwrites existing output.
``end_to_end`` chains them into a resumable pipeline, ``refresh`` incrementally updates a stored forecast from new
deliveries, and ``backtest`` retrains over successive time periods.
"""
