"""Deduplicate snapshot tables to the latest record per user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from duecast.functions.aggregates import row_count
from duecast.functions.packed import split_tags, tags_or_unknown
from duecast.functions.parsing import translate_gender

PROFILE_COLUMNS = ("gender", "age", "id_province", "cell_province", "id_city")


def get_latest_snapshots(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each user's latest row by ``insertdate``, plus ``snapshots`` and ``first_seen``.

    Ties are broken by the greatest values in the order of ``columns``, with nulls lowest. Using an aggregate instead
    of a window reduces each user to one row per partition before the shuffle, and also supports streaming.
    """
    return (
        snapshots.groupBy("user_id")
        .agg(
            F.max(struct("insertdate", *columns)).alias("row"),
            row_count().alias("snapshots"),
            F.min("insertdate").alias("first_seen"),
        )
        .select("user_id", "row.*", "snapshots", "first_seen")
    )


def get_latest_raw_profiles(profiles: DataFrame) -> DataFrame:
    return get_latest_snapshots(profiles, PROFILE_COLUMNS)


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest profiles. Gender is translated after deduplication so that it cannot affect tie-breaking."""
    return get_latest_raw_profiles(profiles).withColumn("gender", translate_gender())


def get_latest_ages(profiles: DataFrame) -> DataFrame:
    """Return the latest (user_id, age). Tie-break columns after age cannot affect the result, so they are not read."""
    return get_latest_snapshots(
        profiles, PROFILE_COLUMNS[: PROFILE_COLUMNS.index("age") + 1]
    ).select("user_id", "age")


def get_latest_tag_lists(tag_lists: DataFrame) -> DataFrame:
    """Return each user's latest tag list as a string (``taglist``, never null) and as an array (``tags``)."""
    return get_latest_snapshots(tag_lists, ["taglist"]).withColumns(
        {"taglist": tags_or_unknown(), "tags": split_tags()}
    )
