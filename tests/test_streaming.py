"""Test that streaming results match the batch SQL when rows arrive out of order, across micro-batches and a crash."""

from __future__ import annotations

import threading
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duecast.plans import streams, streams_sql
from duecast.sources.book import LoanBook
from duecast.sources.versioned import VersionedTable
from duecast.streaming.keyed import greatest, emit_state_changes, make_sum_reducer
from duecast.streaming.users import live_profiles
from tests.comparing import assert_same_rows, run_sql
from tests.small_books import append_rows, copy_book, write_book

STREAMS = [
    ("stream_behavior_counts", "user_behavior_logs"),
    ("stream_latest_profile", "user_info"),
    ("stream_tag_holders", "user_taglist"),
    ("stream_repay_features", "user_repay_logs"),
    ("stream_daily_cash_received", "user_repay_logs"),
    ("stream_loan_forecast", "test_loans"),
]


def simulate_incremental_arrival(book: str, table: str, target_dir: Path):
    """Mirror a loan book with ``table`` initially empty, then write a random third of its rows per iteration."""
    (target_dir / f"{table}.parquet").mkdir(parents=True)
    for path in Path(book).iterdir():
        if path.stem != table:
            (target_dir / path.name).symlink_to(path)
    rows = pq.read_table(f"{book}/{table}.parquet")
    for batch_number, row_indices in enumerate(
        np.array_split(np.random.default_rng(3).permutation(rows.num_rows), 3)
    ):
        yield pq.write_table(
            rows.take(row_indices),
            target_dir / f"{table}.parquet" / f"{batch_number}.parquet",
        )


@pytest.mark.parametrize(("name", "table"), STREAMS)
def test_crash_after_commit_does_not_lose_or_duplicate_rows(
    spark, odd_book, tmp_path, monkeypatch, name, table
):
    original_commit = VersionedTable.commit

    def commit_then_crash(versioned_table, version, df):
        committed_df = original_commit(versioned_table, version, df)
        if version:
            raise InterruptedError("stopped before the batch was acknowledged")
        return committed_df

    def process_next_delivery():
        next(deliveries)
        return getattr(streams, name)(spark, f"{tmp_path}/book", f"{tmp_path}/out")

    deliveries = simulate_incremental_arrival(odd_book, table, tmp_path / "book")
    assert not process_next_delivery().isEmpty()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", commit_then_crash)
        process_next_delivery()
    assert_same_rows(
        process_next_delivery(), run_sql(odd_book, getattr(streams_sql, name.upper()))
    )


def test_table_is_up_to_date_after_each_micro_batch(spark, odd_book, tmp_path):
    profile_stream = live_profiles(
        LoanBook(spark, odd_book).stream("user_info", files_per_batch=1), str(tmp_path)
    )
    profile_stream.catch_up()
    version_totals = [
        profile_stream.table.read(version).groupBy().sum("user_basic_count").first()[0]
        for version in (0, 1)
    ]
    file_row_counts = [
        pq.read_metadata(path).num_rows
        for path in Path(odd_book, "user_info.parquet").iterdir()
    ]
    assert version_totals[0] in file_row_counts and version_totals[1] == sum(
        file_row_counts
    )


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("stream_behavior_counts", "user_behavior_logs", (2, None, 2)),
        ("stream_tag_holders", "user_taglist", (1, "new", date(2030, 1, 1))),
        (
            "stream_loan_forecast",
            "test_loans",
            (10**9, 1, date(2024, 3, 1), date(2024, 4, 1), 50.0),
        ),
    ],
)
def test_single_user_batch_prunes_reads_and_writes_only_that_user(
    spark, odd_book, tmp_path, monkeypatch, name, table, row
):
    def spy_read(versioned_table, *args, **kwargs):
        df = original_read(versioned_table, *args, **kwargs)
        if (
            "user_id" in versioned_table.keys
            and threading.current_thread() is not threading.main_thread()
        ):
            ranges_read.append(sum("/version-0/" in file for file in df.inputFiles()))
        return df

    monkeypatch.setattr("duecast.sources.versioned.ROWS_PER_RANGE", 20)
    book = copy_book(odd_book, tmp_path / "book")
    original_read = VersionedTable.read
    ranges_read = []
    getattr(streams, name)(spark, book, f"{tmp_path}/out")
    append_rows(book, table, [row])
    monkeypatch.setattr(VersionedTable, "read", spy_read)
    result_df = getattr(streams, name)(spark, book, f"{tmp_path}/out")
    written_tables = [
        pq.read_table(path) for path in tmp_path.glob("out/*/version-1/**/*.parquet")
    ]
    # Only the forecast stream looks up users in stored tables; the others rely solely on their streaming state.
    assert (
        max(ranges_read, default=0) == (name == "stream_loan_forecast")
        and written_tables
    )
    assert all(
        set(rows["user_id"].to_pylist()) <= {row[0]}
        for rows in written_tables
        if "user_id" in rows.column_names
    )
    assert_same_rows(result_df, run_sql(book, getattr(streams_sql, name.upper())))


def test_multi_user_batch_writes_only_changed_rows(spark, tmp_path):
    book = write_book(
        tmp_path / "book",
        user_behavior_logs=[(user_id, None, user_id % 3) for user_id in range(30_000)],
    )
    streams.stream_behavior_counts(spark, book, f"{tmp_path}/out")
    append_rows(
        book,
        "user_behavior_logs",
        [(user_id, None, 2) for user_id in range(0, 30_000, 30)],
    )
    result_df = streams.stream_behavior_counts(spark, book, f"{tmp_path}/out")
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/*/version-1/**/*.parquet")
        )
        == 1_000
    )
    assert_same_rows(result_df, run_sql(book, streams_sql.STREAM_BEHAVIOR_COUNTS))


def collect_stateful_output(
    spark, base_dir: Path, schema: str, reducer, batches: list[list[tuple]]
) -> list[Counter]:
    """Return the state changes emitted for each batch, restarting the query from its checkpoint between batches."""
    emitted = []
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(2).write.mode("append").parquet(
            f"{base_dir}/events"
        )
        changes_df = emit_state_changes(
            spark.readStream.schema(schema).parquet(f"{base_dir}/events"), "id", reducer
        )
        writer = changes_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{base_dir}/checkpoint"
        )
        writer = writer.foreachBatch(
            lambda batch_df, _: emitted.append(Counter(map(tuple, batch_df.collect())))
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    return emitted


def test_keyed_state_retracts_replaced_rows_and_ignores_late_and_duplicate_rows(
    spark, tmp_path
):
    large_id = 2**62 + 1
    first_batch = [
        (1, 5, "a"),
        (2, 5, "b"),
        (3, 5, None),
        (4, 5, "d"),
        (large_id, None, "z"),
        (None, 1, "n"),
    ]
    second_batch = [
        (1, 6, None),
        (2, 4, "late"),
        (3, 5, ""),
        (4, 5, "d"),
        (large_id, None, "é"),
        (None, 2, "m"),
        (-1, 0, "c"),
    ]
    reducer = greatest("id", ["day", "text"])
    emitted = collect_stateful_output(
        spark,
        tmp_path,
        "id bigint, day int, text string",
        reducer,
        [first_batch, second_batch],
    )
    retractions = [(*row, -1) for row in first_batch if row[0] not in (2, 4)]
    insertions = [(*row, 1) for row in second_batch if row[0] not in (2, 4)]
    assert emitted == [
        Counter((*row, 1) for row in first_batch),
        Counter(retractions + insertions),
    ]


def test_keyed_state_emits_all_rows_for_changed_ids_only(spark, tmp_path):
    batches = [[(1, 7, 1)] * 25_000 + [(1, None, 2), (2, 7, 1)], [(1, 7, 5)]]
    _, second_output = collect_stateful_output(
        spark,
        tmp_path,
        "id bigint, kind int, count bigint",
        make_sum_reducer("count"),
        batches,
    )
    assert second_output == Counter(
        [(1, 7, 25_000, -1), (1, None, 2, -1), (1, 7, 25_005, 1), (1, None, 2, 1)]
    )


def test_large_ids_keep_precision_alongside_null_and_unchanged_ids(spark, tmp_path):
    unchanged_rows = [(i << 20, 1) for i in range(100)]
    new_rows = [(2**62 + (i << 20) + 1, 1) for i in range(20)] + [(None, 1)]
    _, second_output = collect_stateful_output(
        spark,
        tmp_path,
        "id bigint, day int",
        greatest("id", ["day"]),
        [unchanged_rows, unchanged_rows + new_rows],
    )
    assert second_output == Counter((*row, 1) for row in new_rows)
