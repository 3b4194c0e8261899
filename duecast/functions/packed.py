"""Serialize and parse delimited strings: tag lists, date lists and counts by type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat_ws,
    lit,
    replace,
    sort_array,
    split,
    str_to_map,
    to_date,
    transform,
)

from duecast.functions import ColumnOrName
from duecast.functions.parsing import null_if_token

# Placeholder tag for users whose tag list is missing.
UNKNOWN_TAG = "NULL"

COMPACT_DATE = "yyyyMMdd"


def tags_or_unknown(taglist: ColumnOrName = "taglist") -> Column:
    return coalesce(null_if_token(taglist), lit(UNKNOWN_TAG))


def split_tags(taglist: ColumnOrName = "taglist") -> Column:
    """Split a tag list on ``|``, preserving order, whitespace, empty strings and duplicates."""
    return split(tags_or_unknown(taglist), r"\|")


def distinct_tags(taglist: ColumnOrName = "taglist") -> Column:
    """Split a tag list and deduplicate its tags."""
    return array_distinct(split_tags(taglist))


def serialize_dates(dates: ColumnOrName) -> Column:
    """Serialize an array of dates in ascending order, e.g. ``20230105:20230205``."""
    return replace(array_join(sort_array(dates).cast("array<string>"), ":"), lit("-"))


def parse_date_range(text: ColumnOrName) -> tuple[Column, Column]:
    """Return the earliest and latest dates in a serialized date list, which need not be sorted."""
    date_strings = split(text, ":")
    return to_date(array_min(date_strings), COMPACT_DATE), to_date(
        array_max(date_strings), COMPACT_DATE
    )


def serialize_counts(entries: ColumnOrName) -> Column:
    """Serialize an array of (key, count) structs in ascending key order, e.g. ``1:12+3:4``."""
    pairs = transform(
        sort_array(entries), lambda entry: concat_ws(":", entry["key"], entry["count"])
    )
    return array_join(pairs, "+")


def parse_counts(text: ColumnOrName) -> Column:
    return str_to_map(text, lit(r"\+"), lit(":")).cast("map<string,bigint>")
