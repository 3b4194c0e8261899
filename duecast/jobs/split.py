"""Split labelled loans into training and validation subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from duecast.operators.cash import day_grid
from duecast.operators.sampling import is_held_out
from duecast.sources.book import TRAIN
from duecast.sources.schemas import TABLE_SCHEMAS

VALIDATION = "validation"
VALIDATION_FRACTION = 0.01
SEED = 2019


def assign_subsets(
    loans: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``subset`` column: validation for a random fraction of the training cohort, otherwise the loan's cohort."""
    is_training = col("cohort") == TRAIN
    is_sampled = is_held_out(loans.where(is_training), "listing_id", fraction, seed)
    return loans.withColumn(
        "subset", when(is_training & is_sampled, VALIDATION).otherwise(col("cohort"))
    )


def split_loans(
    loans: DataFrame,
    output_dir: str,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write the loans with all their columns, partitioned by subset, and the validation subset's forecast dates."""
    split_df = write_by_subset(assign_subsets(loans, fraction, seed), output_dir)
    validation_days = day_grid(
        split_df.where(col("subset") == VALIDATION), with_deal_day=False
    )
    validation_days.select("listing_id", "repay_date").write.parquet(
        f"{output_dir}/validation_days"
    )
    return split_df


def write_by_subset(loans: DataFrame, output_dir: str) -> DataFrame:
    loans.write.partitionBy("subset").parquet(f"{output_dir}/loans")
    return loans.sparkSession.read.schema(loans.schema).parquet(f"{output_dir}/loans")


def read_validation_days(spark: SparkSession, split_dir: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["submission_sample"]).parquet(
        f"{split_dir}/validation_days"
    )
