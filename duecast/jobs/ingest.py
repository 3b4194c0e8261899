"""Ingest source files and incremental deliveries into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from duecast.functions.parsing import strict_amount, strict_date
from duecast.operators.quality import profile_columns
from duecast.session import run_concurrently
from duecast.sources.book import LoanBook
from duecast.sources.delimited import read_delimited, reporting_mismatches
from duecast.sources.deliveries import (
    INSTALMENT_KEYS,
    LOG_SCHEMA,
    STATUS_OK,
    PROVENANCE_SCHEMA,
    parse_lines,
    open_versioned_log,
)
from duecast.sources.folders import glob, find_numbered_attempts, run_once, store
from duecast.sources.schemas import SOURCE_SCHEMAS, TABLE_SCHEMAS
from duecast.sources.versioned import VersionedTable

# An unparseable repayment date or amount means the loan was not repaid, so parse it as null rather than reject the file.
_PARSER_OVERRIDES = {
    "train_loans": {"repay_date": strict_date, "repay_amt": strict_amount}
}


def load_source_files(
    spark: SparkSession, csv_folder: str, table_folder: str
) -> DataFrame:
    """Load ``<table>.csv`` files into a loan book, and return a data profile of every column written.

    Also loads ``submission_sample.csv`` (the requested forecast dates) if present. Raises ``SchemaMismatchError``
    if a file does not match its schema.
    """
    book = LoanBook(spark, table_folder)
    optional_tables = (
        ["submission_sample"]
        if glob(spark, f"{csv_folder}/submission_sample.csv")
        else []
    )

    def load_table(name: str) -> DataFrame:
        with reporting_mismatches(name):
            source_df = read_delimited(
                spark,
                f"{csv_folder}/{name}.csv",
                TABLE_SCHEMAS[name],
                parsers=_PARSER_OVERRIDES.get(name),
            )
            stored_df = store(source_df, book.path(name))
        return profile_columns(stored_df).select(lit(name).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, load_table, [*SOURCE_SCHEMAS, *optional_tables]),
    )


def ingest_deliveries(lines: DataFrame, folder: str) -> dict[int, DataFrame]:
    """Write lines not yet ingested into ``folder`` as the next delivery, and return all deliveries keyed by number.

    A delivery contains every non-header line with its ``status``. Valid lines are stored as typed rows; invalid lines
    are quarantined in a separate partition with their raw text.
    """
    spark = lines.sparkSession
    is_valid = col("status") == STATUS_OK
    quarantine_columns = {
        "verdict": when(is_valid, "accepted").otherwise("quarantined"),
        "line": when(~is_valid, col("line")),
    }
    new_lines = parse_lines(lines).withColumns(quarantine_columns)
    reader = spark.read.schema(new_lines.schema)
    paths = find_numbered_attempts(spark, f"{folder}/delivery")
    if paths:
        ingested_ids = spark.read.schema("line_id bigint").parquet(
            *paths.values(), recursiveFileLookup=True
        )
        new_lines = new_lines.join(ingested_ids, "line_id", "left_anti")
    if not paths or not new_lines.isEmpty():
        number = len(paths) + 1
        paths[number] = run_once(
            spark,
            f"{folder}/delivery-{number}",
            new_lines.write.partitionBy("verdict").parquet,
        )
    return {
        number: reader.parquet(path).drop("verdict") for number, path in paths.items()
    }


def get_or_create_log(instalments: DataFrame, folder: str) -> VersionedTable:
    """Open the repayment log in ``folder``, initializing it from ``instalments`` if it does not exist."""
    log = open_versioned_log(instalments.sparkSession, folder)
    log.commit(
        0, instalments.withColumns(dict.fromkeys(PROVENANCE_SCHEMA.names, lit(None)))
    )
    return log


def merge_deliveries(
    log: VersionedTable, lines: DataFrame, compact: bool = False
) -> DataFrame:
    """Upsert new lines into the log, and return the log with each row's merge ``outcome`` for this run.

    An instalment's latest line replaces all its existing rows, unless a later line has already been merged. Any
    work left incomplete by an interrupted run is also finished.
    """
    previous_version = log.latest()
    for number, delivery in ingest_deliveries(
        lines, f"{log.folder}/deliveries"
    ).items():
        if number > previous_version:
            log.commit(
                number,
                _get_latest_changes(
                    log, delivery.where(col("status") == STATUS_OK), number
                ),
            )
    if compact:
        log.compact()
    outcome = when(col("delivery") > previous_version, col("outcome")).otherwise("kept")
    return log.read().select(*LOG_SCHEMA.names, outcome.alias("outcome"))


def _get_latest_changes(
    log: VersionedTable, valid_lines: DataFrame, delivery_number: int
) -> DataFrame:
    """Return the latest line for each instalment, skipping any that is not newer than the line already merged."""
    incoming = valid_lines.select(
        *INSTALMENT_KEYS, struct("line_id", *LOG_SCHEMA.names).alias("line")
    )
    existing = log.read(delivery_number - 1, near=valid_lines).select(
        *INSTALMENT_KEYS, "line_id"
    )
    existing = existing.join(
        valid_lines.select(INSTALMENT_KEYS), INSTALMENT_KEYS, "left_semi"
    )
    candidates = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(INSTALMENT_KEYS)
        .agg(
            F.max("line").alias("line"),
            F.max("line_id").alias("merged"),
            bool_or(col("line").isNull()).alias("logged"),
        )
    )
    return candidates.where(
        col("merged").isNull() | (col("line.line_id") > col("merged"))
    ).select(
        "line.*",
        lit(delivery_number).alias("delivery"),
        when(col("logged"), "updated").otherwise("inserted").alias("outcome"),
    )
