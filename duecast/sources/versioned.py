"""Idempotent upserts into plain Parquet, with cost proportional to the size of the change."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from duecast.operators.joins import join_on_keys
from duecast.sources import folders
from duecast.sources.key_ranges import (
    find_files_for_keys,
    build_pushdown_filter,
    write_range_partitioned,
)

ROWS_PER_RANGE = 2_000_000
# A layer is compacted only when its row count is at most this multiple of the newer layers' combined row count.
LAYER_RATIO = 8


class _Layer(NamedTuple):
    place: str
    rows: int
    is_in_ranges: bool = False


class VersionedTable:
    """A merge-on-read table with numbered versions, each committed exactly once.

    Rows are upserted on ``keys``, or appended if there are no keys. Each commit adds a new layer, and reads drop rows
    superseded by newer layers. Layers of similar size are compacted, which keeps the layer count low and limits
    amortized write amplification to a small factor regardless of table size. Large layers are range-partitioned
    by key, with the number of partitions growing with the layer size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)

    def has(self, version: int) -> bool:
        return bool(
            folders.find_completed_attempts(
                self.spark, f"{self.folder}/version-{version}"
            )
        )

    def latest(self) -> int | None:
        return max(self._attempts(), default=None)

    def commit(self, version: int, rows: DataFrame) -> DataFrame:
        """Write a version unless it is already committed, and return its ``changes``."""

        def write_version(attempt_dir: str) -> None:
            typed_df = rows.select(
                [col(field.name).cast(field.dataType) for field in self.schema]
            )
            changes_df = folders.store(typed_df, f"{attempt_dir}/changes")
            if self.keys:
                self._stack(
                    self._layers(version - 1),
                    _Layer(
                        _version_relative_path(attempt_dir, "changes"),
                        changes_df.count(),
                    ),
                    attempt_dir,
                )

        folders.run_once(self.spark, f"{self.folder}/version-{version}", write_version)
        return self.changes(version)

    def changes(self, version: int) -> DataFrame:
        """Return the rows committed in ``version``."""
        return self._scan([f"{self._attempt_at(version)}/changes"])

    def read(
        self, as_of_version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot at ``as_of_version``.

        If ``near`` is given, return only rows whose first key appears in it, pruning files in range-partitioned layers.
        """
        if self.keys:
            return self._combined(self._layers(as_of_version), near)
        versions = self._attempts().items()
        return self._scan(
            [
                f"{path}/changes"
                for version, path in versions
                if as_of_version is None or version <= as_of_version
            ]
        )

    def compact(self) -> None:
        """Merge the latest version's layers so that full-table reads need only a scan and no join."""
        if len(layers := self._layers(None)) > 1:
            compaction_dir = f"{self._attempt_at(None)}/compacted"
            folders.run_once(
                self.spark,
                compaction_dir,
                lambda path: self._note([self._merged(layers, path)], path),
            )

    def retirable(self, kept: Collection[int] = ()) -> list[str]:
        """List data directories not referenced by the latest version or the ``kept`` versions. Deletes nothing."""
        versions = {*kept, self.latest()} - {None}
        referenced_paths = {
            layer.place for version in versions for layer in self._layers(version)
        }
        referenced_paths |= {
            _version_relative_path(self._attempt_at(version), "changes")
            for version in versions
        }
        attempt_dirs = self._attempts().values() if self.keys else ()
        patterns = [
            f"{attempt_dir}/{{changes,rows,compacted/*/rows}}"
            for attempt_dir in attempt_dirs
        ]
        return [
            path
            for pattern in patterns
            for path in folders.glob(self.spark, pattern)
            if _version_relative_path(path) not in referenced_paths
        ]

    def _stack(self, layers: list[_Layer], changes: _Layer, attempt_dir: str) -> None:
        top_layers = [changes] if changes.rows else []
        while layers and layers[-1].rows <= LAYER_RATIO * sum(
            layer.rows for layer in top_layers
        ):
            top_layers.insert(0, layers.pop())
        if len(top_layers) > 1 or changes.rows > ROWS_PER_RANGE:
            top_layers = [self._merged(top_layers, attempt_dir)]
        self._note(layers + top_layers, attempt_dir)

    def _merged(self, layers: Sequence[_Layer], attempt_dir: str) -> _Layer:
        merged_df = self._combined(layers)
        path = f"{attempt_dir}/rows"
        num_partitions = math.ceil(sum(layer.rows for layer in layers) / ROWS_PER_RANGE)
        if num_partitions == 1:
            return _Layer(
                _version_relative_path(path),
                folders.store(merged_df.coalesce(1), path).count(),
            )
        return _Layer(
            _version_relative_path(path),
            write_range_partitioned(merged_df, self.keys, num_partitions, path).count(),
            is_in_ranges=True,
        )

    def _combined(
        self, layers: Sequence[_Layer], near: DataFrame | None = None
    ) -> DataFrame:
        key_field = self.schema[self.keys[0]]
        keys_df = (
            None
            if near is None
            else near.select(col(key_field.name).cast(key_field.dataType))
        )

        def scan_layer(layer: _Layer) -> DataFrame:
            path = f"{self.folder}/{layer.place}"
            if near is None or not layer.is_in_ranges:
                return self._scan([path])
            return self._scan(find_files_for_keys(path, keys_df)).where(
                build_pushdown_filter(keys_df)
            )

        def drop_superseded(rows: DataFrame, *newer_dfs: DataFrame) -> DataFrame:
            newer_keys_df = newer_dfs and reduce(DataFrame.union, newer_dfs).select(
                self.keys
            )
            return (
                join_on_keys(
                    rows, newer_keys_df, self.keys, "left_anti", null_safe=True
                )
                if newer_dfs
                else rows
            )

        layer_dfs = list(map(scan_layer, layers)) or [self._scan([])]
        merged_df = reduce(
            DataFrame.union,
            [drop_superseded(*layer_dfs[i:]) for i in range(len(layer_dfs))],
        )
        return (
            merged_df
            if near is None
            else join_on_keys(
                merged_df, keys_df, [key_field.name], "left_semi", null_safe=True
            )
        )

    def _note(self, layers: Sequence[_Layer], attempt_dir: str) -> None:
        folders.write_text(self.spark, f"{attempt_dir}/layers.json", json.dumps(layers))

    def _layers(self, as_of_version: int | None) -> list[_Layer]:
        """Return the layers in the manifest at ``as_of_version``, oldest first."""
        if not (attempt_dir := self._attempt_at(as_of_version)):
            return []
        attempt_dir = folders.find_completed_attempts(
            self.spark, f"{attempt_dir}/compacted"
        ).get("compacted", attempt_dir)
        return [
            _Layer(*layer)
            for layer in json.loads(
                folders.read_text(self.spark, f"{attempt_dir}/layers.json")
            )
        ]

    def _attempts(self) -> dict[int, str]:
        return folders.find_numbered_attempts(self.spark, f"{self.folder}/version")

    def _attempt_at(self, as_of_version: int | None) -> str | None:
        """Return the attempt path of the latest version up to ``as_of_version``. An exact match avoids a full listing."""
        exact_matches = list(
            folders.find_completed_attempts(
                self.spark, f"{self.folder}/version-{as_of_version}"
            ).values()
        )
        candidates = exact_matches or [
            path
            for version, path in self._attempts().items()
            if as_of_version is None or version <= as_of_version
        ]
        return candidates[-1] if candidates else None

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


def _version_relative_path(*parts: str) -> str:
    """Return the path starting at its version directory, so that the table can be relocated."""
    return "version-" + "/".join(parts).rpartition("/version-")[2]
