from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from duecast.session import build_session
from tests.odd_book import write_edge_case_book

pytest.register_assert_rewrite("tests.comparing")

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}

# Simulate large inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

CONCURRENT_PLANS = 4


class PlanRun(NamedTuple):
    frame: DataFrame
    rows: pa.Table
    output: Path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Return a local Spark session that retries a failed task once."""
    session = build_session("local[*,2]", LOCAL_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[SparkSession]:
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield spark
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_book(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a loan book large enough for model training, including edge-case rows."""
    return write_edge_case_book(
        data_root / "sf0.01", tmp_path_factory.mktemp("medium_book")
    )


@pytest.fixture(scope="session")
def odd_book(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest loan book, with edge-case rows added to every table."""
    return write_edge_case_book(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd_book")
    )


@pytest.fixture(scope="module")
def started(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    book: str,
    tmp_path_factory: pytest.TempPathFactory,
):
    """Run the plans for a module's selected tests concurrently, since small Spark jobs spend most of their time waiting."""

    def run_plan(plan: Callable[..., DataFrame], output_path: Path) -> PlanRun:
        options = (
            {"output": str(output_path)}
            if "output" in inspect.signature(plan).parameters
            else {}
        )
        df = plan(spark, book, **options)
        return PlanRun(df, df.toArrow(), output_path)

    plans = [
        _get_test_plan(item)
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(CONCURRENT_PLANS)
    yield {
        plan: pool.submit(run_plan, plan, tmp_path_factory.mktemp("plan") / "out")
        for plan in plans
        if plan
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request: pytest.FixtureRequest, started: dict) -> PlanRun:
    """Return the result of running the plan in the test's ``runs`` marker on the module's ``book``."""
    return started[_get_test_plan(request.node)].result()


def _get_test_plan(item: pytest.Item) -> Callable[..., DataFrame] | None:
    marker = item.get_closest_marker("runs")
    return marker and marker.kwargs["plan"]
