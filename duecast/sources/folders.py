"""Shared storage utilities that let jobs recover from executor loss and restarts.

Nothing here deletes or overwrites. A step writes to a new attempt directory and adds a completion marker when it
finishes; readers only see completed attempts. This requires no atomic rename, so it also works on object stores.
"""

from __future__ import annotations

import gc
import logging
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

DONE_MARKER = "_DONE"
RESULTS_DIR_CONF_KEY = "spark.duecast.resultsDir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    # Spark checkpoints into a subdirectory of the configured path and may delete it when the session ends.
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or (context.getCheckpointDir() or "").rpartition("/")[0]
    )
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="duecast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for temporary data needed only while the application runs."""
    root = get_shared_root(spark)
    return f"{spark.sparkContext.getCheckpointDir() or root}/duecast-scratch/{prefix}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate and log a unique default output path, separate from the scratch directories."""
    root = (
        spark.conf.get(RESULTS_DIR_CONF_KEY, None)
        or f"{get_shared_root(spark)}/duecast-results"
    )
    folder = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    log.info("no output folder was named, so results go to %s", folder)
    return folder


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a checkpoint on shared storage."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up unreferenced DataFrames now, not up to 30 minutes later."""
    gc.collect()
    spark._jvm.System.gc()


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern`` on any file system that Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def find_completed_attempts(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Map the name of each completed step matching ``pattern`` to its first completed attempt in path order."""
    attempts: dict[str, str] = {}
    for marker_path in glob(spark, f"{pattern}/attempt-*/{DONE_MARKER}"):
        attempt_dir = marker_path.rpartition("/")[0]
        attempts.setdefault(attempt_dir.split("/")[-2], attempt_dir)
    return attempts


def find_numbered_attempts(spark: SparkSession, prefix: str) -> dict[int, str]:
    """Return the completed attempts of steps named ``<prefix>-<number>``, keyed by number in ascending order."""
    attempts = find_completed_attempts(spark, f"{prefix}-*")
    return dict(
        sorted(
            (int(name.rpartition("-")[2]), attempt_dir)
            for name, attempt_dir in attempts.items()
        )
    )


def run_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Run ``write_fn`` in a new attempt under ``folder`` unless one already completed; return the output path."""
    completed_attempts = find_completed_attempts(spark, folder)
    if completed_attempts:
        return next(iter(completed_attempts.values()))
    attempt_dir = f"{folder}/attempt-{uuid.uuid4().hex}"
    write_fn(attempt_dir)
    write_text(spark, f"{attempt_dir}/{DONE_MARKER}", "")
    return attempt_dir


def check_job_fingerprint(spark: SparkSession, folder: str, fingerprint: str) -> None:
    """Record a resumable job's fingerprint, and raise if the job is resumed with different inputs or settings."""
    attempt_dir = run_once(
        spark,
        f"{folder}/made_from",
        lambda path: write_text(spark, f"{path}/note.txt", fingerprint),
    )
    if (
        stored_fingerprint := read_text(spark, f"{attempt_dir}/note.txt")
    ) != fingerprint:
        raise ValueError(f"{folder} holds another run, of {stored_fingerprint}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
