"""Parsing of delivered repayment log lines, and the versioned table they are merged into."""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, split, when
from pyspark.sql.types import StructType

from duecast.functions.parsing import AMOUNT_PATTERN, DATE_PATTERN, NULL_TOKEN, matches
from duecast.sources.schemas import (
    DATE,
    ID,
    INT,
    NUMBER,
    SOURCE_SCHEMAS,
    TEXT,
    build_schema,
)
from duecast.sources.versioned import VersionedTable

LOG_SCHEMA = SOURCE_SCHEMAS["user_repay_logs"]
CSV_HEADER = ",".join(LOG_SCHEMA.names)
REQUIRED_COLUMNS = ("user_id", "listing_id", "order_id", "due_date")
STATUS_OK = "ok"
INSTALMENT_KEYS = ["listing_id", "order_id"]
# Source delivery, source line and merge outcome of each row in the stored log; null for the original rows.
PROVENANCE_SCHEMA = build_schema(delivery=INT, line_id=ID, outcome=TEXT)

# Required format for each data type. The digit limits ensure that values never overflow a bigint or an int.
_TYPE_PATTERNS = {
    ID: "[0-9]{1,18}",
    INT: "[0-9]{1,9}",
    DATE: DATE_PATTERN,
    NUMBER: AMOUNT_PATTERN,
}
_LINE_PATTERN = ",".join(
    f"(?:{_TYPE_PATTERNS[field.dataType]}|{re.escape(NULL_TOKEN)}|)"
    for field in LOG_SCHEMA
)


def open_versioned_log(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the versioned repayment log. Version 0 is the original log and version n is the log after delivery n."""
    return VersionedTable(
        spark, folder, StructType([*LOG_SCHEMA, *PROVENANCE_SCHEMA]), INSTALMENT_KEYS
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and add a validation ``status`` and the log's typed columns, which are null for invalid lines.

    The status is the first match among bad_shape, bad_value, missing_key and ok.
    """
    raw_values = {
        field: get("_fields", position) for position, field in enumerate(LOG_SCHEMA)
    }
    is_present = {
        field: ~raw_value.isin("", NULL_TOKEN)
        for field, raw_value in raw_values.items()
    }
    invalid_date_conditions = [
        is_present[field] & col(field.name).isNull()
        for field in raw_values
        if field.dataType == DATE
    ]
    status = (
        when(col("line").isNull() | (size("_fields") != len(raw_values)), "bad_shape")
        .when(
            reduce(
                operator.or_, invalid_date_conditions, ~matches("line", _LINE_PATTERN)
            ),
            "bad_value",
        )
        .when(
            reduce(operator.or_, [col(name).isNull() for name in REQUIRED_COLUMNS]),
            "missing_key",
        )
        .otherwise(STATUS_OK)
    )
    return (
        lines.where(~col("line").eqNullSafe(CSV_HEADER))
        .withColumn("_fields", split("line", ","))
        .withColumns(
            {
                field.name: when(
                    is_present[field], raw_values[field].try_cast(field.dataType)
                )
                for field in raw_values
            }
        )
        .withColumn("status", status)
        .withColumns(
            {
                name: when(col("status") == STATUS_OK, col(name))
                for name in LOG_SCHEMA.names
            }
        )
        .drop("_fields")
    )
