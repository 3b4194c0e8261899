"""Tests for file sources and stored tables. All input files, including corrupted ones, are synthetic."""

from __future__ import annotations

import csv
import random
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, date_from_unix_date, lit, sha1, when
from duecast.features.vectors import MissingFeaturesError
from duecast.jobs import ingest
from duecast.plans import borrowers, predictions, tables
from duecast.sources import folders, versioned
from duecast.sources.book import LoanBook
from duecast.sources.models import ModelStore
from duecast.sources.schemas import (
    ID,
    SOURCE_SCHEMAS,
    TABLE_SCHEMAS,
    TEXT,
    SchemaMismatchError,
    build_schema,
    create_small_dataframe,
)
from duecast.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows
from tests.small_books import append_rows, copy_book

ID_NOTE_SCHEMA = build_schema(id=ID, note=TEXT)


def test_schema_check_reports_wrong_types_and_missing_columns(spark, tmp_path):
    create_small_dataframe(
        spark, [], "listing_id int, term int, rate double"
    ).write.parquet(f"{tmp_path}/listing_info.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="listing_id should be bigint but is int; principal .* missing",
    ):
        LoanBook(spark, str(tmp_path)).check(["listing_info"])


def test_run_once_reruns_failed_step_and_skips_completed_step(spark, tmp_path):
    def write_then_fail(attempt_path: str) -> None:
        spark.range(9).write.parquet(attempt_path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        folders.run_once(spark, f"{tmp_path}/step", write_then_fail)
    folders.run_once(spark, f"{tmp_path}/step", spark.range(2).write.parquet)
    assert (
        spark.read.parquet(
            folders.run_once(spark, f"{tmp_path}/step", write_then_fail)
        ).count()
        == 2
    )


def test_existing_output_is_not_overwritten(spark, odd_book, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        tables.latest_user_profile(spark, odd_book, str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        folders.get_shared_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(folders.get_shared_root(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(make_stub_session("yarn", {}))


def test_default_output_path_is_logged_and_outside_scratch_dir(caplog):
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    with caplog.at_level("INFO", "duecast"):
        output_path = folders.new_output_path(session, "model")
    assert output_path in caplog.text and not output_path.startswith(
        folders.new_scratch_path(session, "model").rpartition("/")[0]
    )
    session = make_stub_session("yarn", {folders.RESULTS_DIR_CONF_KEY: "hdfs:///kept/"})
    assert folders.new_output_path(session, "model").startswith("hdfs:///kept/model-")


def test_upserts_are_idempotent_and_old_versions_stay_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ID_NOTE_SCHEMA, ["id"])
    expected = {}
    snapshots = []
    assert table.read().isEmpty()
    for version, keys in enumerate([[1, 2, None], [2, 3], [], [None, 3], [1], [1, 4]]):
        table.commit(
            version,
            create_small_dataframe(
                spark, [(key, f"v{version}") for key in keys], ID_NOTE_SCHEMA
            ),
        )
        table.commit(
            version, create_small_dataframe(spark, [(1, "replayed")], ID_NOTE_SCHEMA)
        )
        expected = expected | dict.fromkeys(keys, f"v{version}")
        snapshots.append(expected)
    for version in (2, 3, 5):
        rows = table.read(version).collect()
        assert dict(rows) == snapshots[version] and len(rows) == len(snapshots[version])


def make_range_df(spark, ids: range, note: str) -> DataFrame:
    return spark.range(ids.start, ids.stop, ids.step, 4).withColumn(
        "note", sha1(concat(lit(note), "id"))
    )


def test_commit_size_is_independent_of_table_size(spark, tmp_path, monkeypatch):
    def measure_commit(num_rows: int) -> tuple[int, int]:
        table = VersionedTable(spark, f"{tmp_path}/{num_rows}", ID_NOTE_SCHEMA, ["id"])
        table.commit(0, make_range_df(spark, range(num_rows), "old"))
        changes_df = table.commit(
            1, make_range_df(spark, range(0, num_rows, num_rows // 1_000), "new")
        )
        assert table.read().count() == num_rows
        assert_same_rows(table.read(near=changes_df), changes_df)
        files = tmp_path.glob(f"{num_rows}/version-1/**/*")
        return sum(file.stat().st_size for file in files if file.is_file()), len(
            table.read(0).inputFiles()
        )

    monkeypatch.setattr(versioned, "ROWS_PER_RANGE", 10_000)
    (small_bytes, small_num_ranges), (large_bytes, large_num_ranges) = measure_commit(
        20_000
    ), measure_commit(200_000)
    assert large_bytes == pytest.approx(small_bytes, rel=0.1) and (
        small_num_ranges,
        large_num_ranges,
    ) == (2, 20)


@pytest.mark.parametrize("kind", ["bigint", "string", "date"])
def test_key_lookup_prunes_unrelated_ranges(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(versioned, "ROWS_PER_RANGE", 1_000)
    int_key = when(col("id") % 3 == 0, 5_000).when(col("id") > 2, col("id")).cast("int")
    key = date_from_unix_date(int_key) if kind == "date" else int_key.cast(kind)
    df = make_range_df(spark, range(12_000), "").withColumn("key", key)
    table = VersionedTable(spark, str(tmp_path), df.schema, ["key"])
    table.commit(0, df)
    # Cover the null key, a unique key, and a skewed key that holds a third of the rows.
    for row_id, expected_count, allowed_file_counts in (
        (1, 2, [1]),
        (100, 1, [1]),
        (3, 4_001, [4, 5, 6]),
    ):
        pruned_df = table.read(near=df.where(col("id") == row_id))
        assert (
            pruned_df.count() == expected_count
            and len(pruned_df.inputFiles()) in allowed_file_counts
        )
    assert (
        "EqualTo(key,"
        in pruned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("PushedFilters")[2]
    )
    assert table.read(near=df.where("id > 100")).count() == 12_000 - 67


def test_compaction_bounds_layer_count_and_obsolete_layers_are_safe_to_delete(
    spark, tmp_path
):
    table = VersionedTable(spark, f"{tmp_path}/table", ID_NOTE_SCHEMA, ["id"])
    expected = {}
    for version in range(10):
        changes_df = make_range_df(
            spark,
            range(400) if version == 0 else range(version, 500, 40),
            f"v{version}",
        )
        expected |= dict(table.commit(version, changes_df).collect())
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    v3_snapshot = table.read(3).toArrow()
    table.compact()
    obsolete_paths = {
        Path(urlparse(folder).path) for folder in table.retirable(kept=[3])
    }

    def ignore_obsolete(folder: str, names: list[str]) -> list[str]:
        return [name for name in names if Path(folder, name) in obsolete_paths]

    table_copy = VersionedTable(
        spark,
        str(shutil.copytree(table.folder, tmp_path / "copy", ignore=ignore_obsolete)),
        ID_NOTE_SCHEMA,
        ["id"],
    )
    assert len(obsolete_paths) > 10 and sorted(table_copy.read().collect()) == sorted(
        expected.items()
    )
    assert_same_rows(table_copy.read(3), v3_snapshot)
    assert (
        "Join" not in table_copy.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_incremental_runs_merge_new_lines_and_update_features(
    spark, odd_book, tmp_path
):
    def run_merge() -> DataFrame:
        return tables.merge_repay_log_deliveries(spark, book)

    def collect_new_user_features() -> list:
        features_df = borrowers.repay_history_features(spark, book).where(
            "user_id = 777000"
        )
        return features_df.select(
            "user_repay_count", "user_repay_ratio", "user_repay_amt_max"
        ).collect()

    book = copy_book(odd_book, tmp_path / "book")
    append_rows(
        book,
        "train_loans",
        [(777_000, 777_000, date(2023, 5, 1), date(2023, 6, 1), 1.0)],
    )
    initial_df = tables.merge_repay_log_deliveries(spark, book, f"{book}/repay_log")
    initial_line_count = tables.ingest_repay_log_lines(
        spark, book, f"{tmp_path}/lines"
    ).count()
    assert collect_new_user_features() == []

    may_lines = [
        (10**13, "may", "777000,555000,1,2024-05-01,80,2200-01-01,"),
        (10**13 + 1, "may", "?"),
    ]
    append_rows(book, "repay_log_lines", may_lines)
    after_insert_df = run_merge()
    assert (
        after_insert_df.count() == initial_df.count() + 1
        and collect_new_user_features() == [(1, 0.0, 80.0)]
    )
    assert after_insert_df.where("outcome != 'kept'").select(
        "listing_id", "outcome"
    ).collect() == [(555_000, "inserted")]
    assert (
        tables.ingest_repay_log_lines(spark, book, f"{tmp_path}/lines").count()
        == initial_line_count + 2
    )

    append_rows(
        book,
        "repay_log_lines",
        [(10**13 + 2, "june", "777000,555000,1,2024-05-01,85,2024-05-03,85")],
    )
    after_update_df = run_merge()
    assert after_update_df.where("outcome != 'kept'").select(
        "due_amt", "outcome"
    ).collect() == [(85.0, "updated")]
    assert collect_new_user_features() == [(1, 1.0, 85.0)]
    assert_same_rows(run_merge(), after_update_df.withColumn("outcome", lit("kept")))


def test_late_arriving_line_does_not_overwrite_newer_correction(spark, tmp_path):
    def make_lines_df(line_id: int, amount: int):
        return create_small_dataframe(
            spark,
            [(line_id, "f", f"1,1,1,2024-04-01,{amount},,")],
            TABLE_SCHEMAS["repay_log_lines"],
        )

    repay_log = ingest.get_or_create_log(
        create_small_dataframe(spark, [], SOURCE_SCHEMAS["user_repay_logs"]),
        str(tmp_path),
    )
    # Simulate a run that stopped after ingestion; the next run must merge the pending delivery.
    ingest.ingest_deliveries(make_lines_df(9, 90), f"{tmp_path}/deliveries")
    assert ingest.merge_deliveries(repay_log, make_lines_df(9, 90)).select(
        "due_amt", "outcome"
    ).collect() == [(90.0, "inserted")]
    assert ingest.merge_deliveries(repay_log, make_lines_df(5, 50)).select(
        "due_amt", "outcome"
    ).collect() == [(90.0, "kept")]


def test_quarantined_lines_preserve_raw_text(spark, odd_book, tmp_path):
    lines_df = LoanBook(spark, odd_book).delivered_lines
    ingest.ingest_deliveries(lines_df, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/delivery-1/*/verdict=quarantined")
    assert {row.status for row in quarantined_df.collect()} == {
        "bad_shape",
        "bad_value",
        "missing_key",
    }
    assert_same_rows(
        quarantined_df.select(lines_df.columns),
        lines_df.join(quarantined_df, "line_id", "left_semi"),
    )


def test_model_store_rejects_unknown_and_oversized_models(spark, odd_book):
    with pytest.raises(KeyError, match="absent"):
        ModelStore(spark, odd_book).load("overdue", "absent")
    with pytest.raises(ValueError, match="too many"):
        ModelStore(spark, odd_book).load("overdue", max_bytes=1000)


def test_prediction_rejects_file_with_missing_features(spark, odd_book, tmp_path):
    (tmp_path / "in.tsv").write_text("listing_id\tdue_amt\n1\t2\n")
    with pytest.raises(MissingFeaturesError, match="principal"):
        predictions.predict_overdue_from_file(spark, odd_book, f"{tmp_path}/in.tsv")
