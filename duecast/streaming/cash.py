"""Streaming updates of forecast and received cash as loans and payments arrive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from duecast.features.inputs import join_model_inputs
from duecast.functions.aggregates import row_count
from duecast.functions.repayment import (
    UNPAID_SENTINEL_DATE,
    days_early,
    normalize_amount,
)
from duecast.operators.cash import daily_forecast
from duecast.session import run_concurrently
from duecast.sources.folders import new_scratch_path
from duecast.sources.schemas import DATE, ID, NUMBER, build_schema
from duecast.sources.versioned import VersionedTable
from duecast.streaming.live import LiveTable, create_versioned_table, upsert_stream
from duecast.trees.model import Model
from duecast.trees.scoring import predictions


def live_cash_received(instalments_df: DataFrame, folder: str) -> LiveTable:
    """Aggregate payment counts and amounts by repayment date. Duplicates are dropped however late they arrive."""
    # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as distinct keys.
    normalized_amounts = {name: col(name) + 0.0 for name in ("due_amt", "repay_amt")}
    payments_df = instalments_df.where(
        col("repay_date") != lit(UNPAID_SENTINEL_DATE)
    ).withColumns(normalized_amounts)
    payments_df = payments_df.mapInArrow(
        _deduplicate_batches, payments_df.schema
    ).dropDuplicates()
    daily_totals_df = payments_df.groupBy("repay_date").agg(
        row_count().alias("payments"),
        zeroifnull(F.sum("repay_amt")).alias("received_amt"),
        zeroifnull(F.sum(when(days_early() > 0, col("repay_amt")))).alias("early_amt"),
    )
    return upsert_stream(daily_totals_df, folder, ["repay_date"])


def live_forecast(
    loans_df: DataFrame,
    listings_df: DataFrame,
    user_dfs: Sequence[DataFrame],
    models: Sequence[Model],
    folder: str,
) -> LiveTable:
    """Forecast the expected daily cash for each incoming loan.

    ``user_dfs`` are the per-user inputs. They and the listings are written to range-partitioned lookup tables once
    at startup, and each micro-batch reads only the key ranges that cover its loans.
    """
    spark = loans_df.sparkSession
    table = VersionedTable(
        spark,
        f"{folder}/table",
        build_schema(listing_id=ID, repay_date=DATE, repay_amt=NUMBER),
    )
    all_users_df = reduce(
        lambda left, right: left.join(right, "user_id", "full"), user_dfs
    )
    static_dfs = {"listing_id": listings_df, "user_id": all_users_df}
    lookup_tables = {
        key: create_versioned_table(df, new_scratch_path(spark, "lookup"), [key])
        for key, df in static_dfs.items()
    }
    run_concurrently(
        spark, lambda key: lookup_tables[key].commit(0, static_dfs[key]), lookup_tables
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_listings_df, batch_users_df = (
            lookup.read(0, near=batch_df) for lookup in lookup_tables.values()
        )
        inputs_df = join_model_inputs(batch_df, batch_listings_df, [batch_users_df])
        forecast_df = daily_forecast(
            inputs_df.withColumn("probs", predictions(inputs_df, *models))
        )
        table.commit(
            batch_id,
            forecast_df.withColumn("repay_amt", normalize_amount(col("repay_amt"))),
        )

    return LiveTable(table, loans_df, process_batch, f"{folder}/checkpoint")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew, since streaming ``dropDuplicates`` only runs after the shuffle."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
