"""User histories serialized as compact strings, for systems that exchange one line per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    map_values,
    struct,
    when,
)

from duecast.features.activity import action_counts
from duecast.functions.arrays import array_sum
from duecast.functions.packed import (
    serialize_counts,
    serialize_dates,
    parse_date_range,
    parse_counts,
)


def serialize_histories(instalments: DataFrame, actions: DataFrame) -> DataFrame:
    """Serialize each user's distinct ``due_dates`` and ``behavior_counts``. Duplicate rows add no entries to either."""
    due_dates = instalments.groupBy("user_id").agg(
        serialize_dates(collect_set("due_date")).alias("due_dates")
    )
    behavior_type = col("behavior_type")
    entries = collect_list(
        when(behavior_type.isNotNull(), struct(behavior_type.alias("key"), "count"))
    )
    serialized_counts = when(count(behavior_type) > 0, serialize_counts(entries))
    return due_dates.join(
        action_counts(actions)
        .groupBy("user_id")
        .agg(serialized_counts.alias("behavior_counts")),
        "user_id",
        "full",
    )


def add_history_features(histories: DataFrame) -> DataFrame:
    """Add the last due date, the date span in days and the action count, parsed from the serialized columns."""
    first_date, last_date = parse_date_range("due_dates")
    action_count = array_sum(map_values(parse_counts("behavior_counts")), "bigint")
    return histories.withColumns(
        {
            "last_due_date": last_date,
            "span_days": datediff(last_date, first_date),
            "typed_actions": action_count,
        }
    )
