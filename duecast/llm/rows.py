"""Apply keep/drop decisions to document rows.

Decisions are keyed by doc_id and a hash of the text, so they match the right row even if ids are null or not
unique. Only the keys of rejected rows are joined, so texts are not shuffled as long as that key set is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from duecast.llm.tasks import text_or_empty
from duecast.operators.joins import Lookup

ROW_KEY = "row_key"


def row_key() -> Column:
    """Return a join key that is equal for duplicate rows and never equal for different ids."""
    doc_id = col("doc_id").cast("bigint")
    return concat_ws(":", doc_id, F.hex(xxhash64(text_or_empty()))).alias(ROW_KEY)


def drop_rows(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``documents`` whose key is in ``rejected``, preserving all columns."""
    rejected_keys = Lookup.of(rejected.select(ROW_KEY).distinct())
    return rejected_keys.attach_to(
        _with_row_key(documents), [ROW_KEY], "left_anti"
    ).select("row.*")


def filter_by_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return rows marked ``kept`` or without a decision. Duplicates with conflicting decisions are reduced to one row."""
    decisions_by_key = decisions.groupBy(ROW_KEY).agg(
        bool_and("kept").alias("all"), bool_or("kept").alias("one")
    )
    rejected_keys = Lookup.of(decisions_by_key.where(~col("all")).drop("all"))
    keyed_rows = _with_row_key(documents)
    retained = rejected_keys.attach_to(keyed_rows, [ROW_KEY], "left_anti")
    conflicting_keys = rejected_keys.narrow(lambda keys: keys.where("one"))
    if not conflicting_keys.rows.isEmpty():
        first_row = min_by("row", to_json("row")).alias("row")
        retained = retained.unionByName(
            conflicting_keys.attach_to(keyed_rows, [ROW_KEY], "left_semi")
            .groupBy(ROW_KEY)
            .agg(first_row)
        )
    return retained.select("row.*")


def _with_row_key(documents: DataFrame) -> DataFrame:
    """Add the row key, wrapping the caller's columns in a struct to avoid column name collisions."""
    return documents.select(row_key(), struct("*").alias("row"))
