"""Arbitrary per-key streaming state that emits a changelog for each micro-batch.

A streaming aggregation emits only the new values of the groups updated by a batch. A job that needs to retract the
old value, or read a user's other groups, would have to duplicate the state in a lookup table. Here both come
directly from the state store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from duecast.sources.schemas import ID

SIGN_COLUMN = "sign"
# Up to 64 consecutive keys share one state store entry (a page), which amortizes the cost of calling into Python.
PAGE_BITS = 6

# Aggregates rows, preserving the schema. Reducing partial results must equal reducing all rows at once.
StateReducer = Callable[[pa.Table], pa.Table]


def emit_state_changes(
    events_df: DataFrame, key: str, reducer: StateReducer
) -> DataFrame:
    """Aggregate events per integer ``key`` with ``reducer``, and emit a changelog of the keys each batch changes.

    Each changed key emits all its previous rows with ``SIGN_COLUMN`` = -1 and all its new rows with 1.
    Null is a valid key. Events are pre-aggregated map-side, so hot keys do not cause skew. They reach the state
    through pandas, so other integer columns must contain no nulls or stay below 2 ** 53.
    """
    schema = events_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from reducer(pa.table(batch)).to_batches()

    def update_state(
        page_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_state = new_state = (
            pa.ipc.open_stream(state.get[0]).read_all()
            if state.exists
            else arrow_schema.empty_table()
        )
        for pdf in pdf_iter:
            new_events = pa.Table.from_pandas(
                pdf, arrow_schema, preserve_index=False, nthreads=1
            )
            new_state = reducer(pa.concat_tables([new_state, new_events]))
        if len(changes := _diff_state(old_state, new_state, key)):
            state.update((_serialize_table(new_state),))
            # Spark concatenates many pages. Object dtype keeps keys exact however pandas types all-null columns.
            yield pd.DataFrame(changes.to_pydict(), dtype=object)

    grouped_events = (
        events_df.mapInArrow(pre_aggregate, schema)
        .withColumn("_page", shiftright(key, PAGE_BITS))
        .groupBy("_page")
    )
    output_schema = StructType(list(schema)).add(SIGN_COLUMN, ID)
    return grouped_events.applyInPandasWithState(
        update_state,
        output_schema,
        "rows binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def make_sum_reducer(value_col: str) -> StateReducer:
    """Return a reducer that sums ``value_col``, grouping by all other columns."""

    def sum_by_group(table: pa.Table) -> pa.Table:
        group_cols = [name for name in table.column_names if name != value_col]
        sums = table.group_by(group_cols, use_threads=False).aggregate(
            [(value_col, "sum")]
        )
        return sums.rename_columns([*group_cols, value_col]).select(table.column_names)

    return sum_by_group


def greatest(key: str, order_by: Sequence[str]) -> StateReducer:
    """Return a reducer that keeps the top row per key, sorted by ``order_by`` descending with nulls last."""

    def take_top_row_per_key(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by([(name, "descending") for name in order_by])
        indices_by_key = pa.table(
            {"key": sorted_table[key], "place": np.arange(len(sorted_table))}
        ).group_by("key", use_threads=False)
        return sorted_table.take(
            indices_by_key.aggregate([("place", "min")])["place_min"]
        )

    return take_top_row_per_key


def _diff_state(old_state: pa.Table, new_state: pa.Table, key: str) -> pa.Table:
    signs = np.repeat([-1, 1], [len(old_state), len(new_state)])
    signed_rows = pa.concat_tables([old_state, new_state]).append_column(
        SIGN_COLUMN, pa.array(signs)
    )
    changed_rows = make_sum_reducer(SIGN_COLUMN)(signed_rows).filter(
        pc.field(SIGN_COLUMN) != 0
    )
    return signed_rows.filter(
        pc.is_in(signed_rows[key], changed_rows[key].combine_chunks())
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()
