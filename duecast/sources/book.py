"""Access to a loan book, the folder of Parquet tables that is the input to every job."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, explode, lit, when
from pyspark.sql.types import StructType

from duecast.functions.parsing import strict_amount, strict_date
from duecast.functions.repayment import repay_class
from duecast.session import run_concurrently
from duecast.sources.deliveries import LOG_SCHEMA, open_versioned_log
from duecast.sources.schemas import (
    RAW_TRAIN_LOANS_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    require_columns,
)

TRAIN, TEST = "train", "test"


class LoanBook:
    """Reader for the tables stored at ``<folder>/<table>.parquet``, each a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. The DataFrame is memoized, so its files are listed only once."""
        if name not in self._opened:
            needs_parsing = name == "train_loans"
            df = (
                self.spark.read
                if needs_parsing
                else self.spark.read.schema(TABLE_SCHEMAS[name])
            ).parquet(self.path(name))
            self._opened[name] = _with_parsed_outcomes(df) if needs_parsing else df
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob because the file source requires a non-glob path to be a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def check(self, tables: Iterable[str]) -> None:
        """Raise ``SchemaMismatchError`` if a declared column is missing from a stored table or has the wrong type."""

        def validate_schema(name: str) -> None:
            actual_schema = self.spark.read.parquet(self.path(name)).schema
            is_raw = name == "train_loans" and _has_raw_outcomes(actual_schema)
            require_columns(
                name,
                actual_schema,
                RAW_TRAIN_LOANS_SCHEMA if is_raw else TABLE_SCHEMAS[name],
            )

        run_concurrently(self.spark, validate_schema, tables)

    @cached_property
    def labelled_loans(self) -> DataFrame:
        """Training loans with their repayment class as ``label``."""
        return self.train_loans.withColumn("label", repay_class())

    def loans(self, *cohorts: str) -> DataFrame:
        """Union the loans of the given cohorts, adding a ``cohort`` column. Test loans have null outcomes."""
        cohort_dfs = [
            (self.labelled_loans if cohort == TRAIN else self.test_loans).withColumn(
                "cohort", lit(cohort)
            )
            for cohort in cohorts
        ]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            cohort_dfs,
        )

    def borrowers(self, *cohorts: str) -> DataFrame:
        """Return the distinct (user_id, cohort) pairs, partitioned by user for downstream joins."""
        flags = [bool_or(col("cohort") == cohort).alias(cohort) for cohort in cohorts]
        memberships = explode(array(*[when(col(cohort), cohort) for cohort in cohorts]))
        users = self.loans(*cohorts).groupBy("user_id").agg(*flags)
        return users.select("user_id", memberships.alias("cohort")).dropna()

    @property
    def train_loans(self) -> DataFrame:
        """Loans with a known outcome. An unparseable date or amount becomes null, which means not repaid."""
        return self.table("train_loans")

    @property
    def test_loans(self) -> DataFrame:
        return self.table("test_loans")

    @property
    def listings(self) -> DataFrame:
        return self.table("listing_info")

    @property
    def profiles(self) -> DataFrame:
        return self.table("user_info")

    @property
    def tag_lists(self) -> DataFrame:
        return self.table("user_taglist")

    @property
    def actions(self) -> DataFrame:
        return self.table("user_behavior_logs")

    @property
    def log_folder(self) -> str:
        """Path of the versioned repayment log that deliveries are merged into."""
        return f"{self.folder}/repay_log"

    @property
    def has_stored_log(self) -> bool:
        return open_versioned_log(self.spark, self.log_folder).has(0)

    @cached_property
    def instalments(self) -> DataFrame:
        """The repayment log used to build features, including all deliveries merged into the book."""
        if self.has_stored_log:
            return (
                open_versioned_log(self.spark, self.log_folder)
                .read()
                .select(LOG_SCHEMA.names)
            )
        return self.original_instalments

    @property
    def original_instalments(self) -> DataFrame:
        return self.table("user_repay_logs")

    @property
    def requested_days(self) -> DataFrame:
        return self.table("submission_sample")

    @property
    def delivered_lines(self) -> DataFrame:
        return self.table("repay_log_lines")


def _has_raw_outcomes(schema: StructType) -> bool:
    return "repay_date" in schema.names and schema["repay_date"].dataType == TEXT


def _with_parsed_outcomes(loans: DataFrame) -> DataFrame:
    if _has_raw_outcomes(loans.schema):
        loans = loans.withColumns(
            {
                "repay_date": strict_date("repay_date"),
                "repay_amt": strict_amount("repay_amt"),
            }
        )
    return loans.select(TABLE_SCHEMAS["train_loans"].names)
