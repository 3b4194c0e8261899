"""Streaming updates of user features as logs and snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, zeroifnull

from duecast.features.activity import TYPE_COUNTS, action_features
from duecast.features.repayments import aggregate_repay_frequency
from duecast.functions.packed import distinct_tags
from duecast.operators.snapshots import PROFILE_COLUMNS, get_latest_profiles
from duecast.sources.folders import checkpoint_frame
from duecast.sources.schemas import ID, TEXT, build_schema, create_small_dataframe
from duecast.sources.versioned import VersionedTable
from duecast.streaming.keyed import (
    SIGN_COLUMN,
    greatest,
    emit_state_changes,
    make_sum_reducer,
)
from duecast.streaming.live import (
    LiveTable,
    commit_batch,
    create_versioned_table,
    upsert_stream,
)


def live_profiles(snapshots_df: DataFrame, folder: str) -> LiveTable:
    """Maintain each user's latest profile and snapshot count. An older, late snapshot only increments the count."""
    snapshot_count = col("snapshots").alias("user_basic_count")
    profiles_df = get_latest_profiles(snapshots_df).select(
        "user_id", *PROFILE_COLUMNS, "insertdate", snapshot_count
    )
    return upsert_stream(profiles_df, folder, ["user_id"])


def live_repay_features(instalments_df: DataFrame, folder: str) -> LiveTable:
    """Maintain each user's repayment frequency. State holds distinct due dates, so a late row can split an interval."""
    return upsert_stream(aggregate_repay_frequency(instalments_df), folder, ["user_id"])


def live_action_features(actions_df: DataFrame, folder: str) -> LiveTable:
    """Maintain each user's action counts and most and least frequent types. State holds a count per user and type."""
    increments_df = actions_df.select(
        "user_id", "behavior_type", lit(1).cast(ID).alias("count")
    )
    changes_df = emit_state_changes(increments_df, "user_id", make_sum_reducer("count"))

    def compute_features(df: DataFrame) -> DataFrame:
        return action_features(df.where(col(SIGN_COLUMN) > 0)).fillna(
            0, list(TYPE_COUNTS.values())
        )

    empty_changes_df = create_small_dataframe(
        actions_df.sparkSession, [], changes_df.schema
    )
    features_table = create_versioned_table(
        compute_features(empty_changes_df), f"{folder}/table", ["user_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(features_table, compute_features(batch_df), batch_id)

    return LiveTable(features_table, changes_df, process_batch, f"{folder}/checkpoint")


def live_tag_holders(tag_lists_df: DataFrame, folder: str) -> LiveTable:
    """Maintain the user count per tag, keeping tags that drop to 0. A newer tag list retracts the user's previous one."""
    order_by = ["insertdate", "taglist"]
    changes_df = emit_state_changes(
        tag_lists_df.select("user_id", *order_by),
        "user_id",
        greatest("user_id", order_by),
    )
    tag_counts_table = VersionedTable(
        tag_lists_df.sparkSession,
        f"{folder}/table",
        build_schema(tag=TEXT, holders=ID),
        ["tag"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        signed_tags_df = batch_df.select(
            explode(distinct_tags()).alias("tag"), SIGN_COLUMN
        )
        deltas_df = checkpoint_frame(
            signed_tags_df.groupBy("tag")
            .agg(F.sum(SIGN_COLUMN).alias("move"))
            .where(col("move") != 0)
        )
        joined_df = deltas_df.join(
            tag_counts_table.read(batch_id - 1, near=deltas_df), "tag", "left"
        )
        tag_counts_table.commit(
            batch_id,
            joined_df.withColumn("holders", zeroifnull("holders") + col("move")),
        )

    return LiveTable(
        tag_counts_table, changes_df, process_batch, f"{folder}/checkpoint"
    )
