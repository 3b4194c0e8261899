"""Persist training progress to shared storage so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession

from duecast.sources.folders import (
    find_numbered_attempts,
    read_text,
    run_once,
    write_text,
)


class IterationJournal:
    """Stores one entry per completed iteration, keyed by ``description`` so that a run never resumes a different one."""

    def __init__(self, spark: SparkSession, base_dir: str, description: str) -> None:
        self._spark = spark
        self._prefix = f"{base_dir}/fit-{hashlib.sha256(description.encode()).hexdigest()[:32]}/iteration"

    def entries(self) -> list[dict]:
        attempt_dirs = find_numbered_attempts(self._spark, self._prefix).values()
        return [
            json.loads(read_text(self._spark, f"{attempt_dir}/entry.json"))
            for attempt_dir in attempt_dirs
        ]

    def add(self, iteration: int, entry: dict) -> None:
        def write_entry(attempt_dir: str) -> None:
            write_text(self._spark, f"{attempt_dir}/entry.json", json.dumps(entry))

        run_once(self._spark, f"{self._prefix}-{iteration}", write_entry)
