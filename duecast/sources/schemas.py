"""Schema definitions for the loan book tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
NUMBER = DoubleType()
TEXT = StringType()
DATE = DateType()


class SchemaMismatchError(ValueError):
    """Raised when a file or table does not match its expected schema."""


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LOAN_FIELDS = dict(
    listing_id=ID, user_id=ID, auditing_date=DATE, due_date=DATE, due_amt=NUMBER
)

# Schemas of the seven source files after loading.
SOURCE_SCHEMAS = {
    "train_loans": build_schema(**_LOAN_FIELDS, repay_date=DATE, repay_amt=NUMBER),
    "test_loans": build_schema(**_LOAN_FIELDS),
    "listing_info": build_schema(
        listing_id=ID, term=INT, rate=NUMBER, principal=NUMBER
    ),
    "user_info": build_schema(
        user_id=ID,
        gender=TEXT,
        age=INT,
        id_province=TEXT,
        cell_province=TEXT,
        id_city=TEXT,
        insertdate=DATE,
    ),
    "user_taglist": build_schema(user_id=ID, taglist=TEXT, insertdate=DATE),
    "user_behavior_logs": build_schema(
        user_id=ID, behavior_time=TimestampNTZType(), behavior_type=INT
    ),
    "user_repay_logs": build_schema(
        user_id=ID,
        listing_id=ID,
        order_id=INT,
        due_date=DATE,
        due_amt=NUMBER,
        repay_date=DATE,
        repay_amt=NUMBER,
    ),
}

# The repayment columns may also be stored as raw source strings, which are parsed on read.
RAW_TRAIN_LOANS_SCHEMA = build_schema(**_LOAN_FIELDS, repay_date=TEXT, repay_amt=TEXT)

TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "submission_sample": build_schema(listing_id=ID, repay_date=DATE),
    "repay_log_lines": build_schema(line_id=ID, file_name=TEXT, line=TEXT),
    "saved_models": build_schema(
        model_name=TEXT,
        objective=TEXT,
        num_class=INT,
        best_iteration=INT,
        feature_names=ArrayType(TEXT),
    ),
    "saved_trees": build_schema(
        tree_id=ID,
        model_name=TEXT,
        iteration=INT,
        class_id=INT,
        shrinkage=NUMBER,
        tree_structure=TEXT,
    ),
}


def require_columns(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaMismatchError`` if an expected column is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as model metadata. Uses Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
