"""Utilities for storing intermediate results on storage shared by all executors."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.storage import TempPath, HadoopPath

_scratch_paths: ContextVar[list[TempPath] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, deleted when the enclosing scratch scope or the application exits."""
    folder = HadoopPath(spark, get_shared_folder(spark)).draft(label)
    folder.create()
    folder.remove_at_exit()
    if (tracked_paths := _scratch_paths.get()) is not None:
        tracked_paths.append(folder)
    return folder.path


def allocate_scratch_table_name(spark: SparkSession, name: str) -> str:
    """Return a unique table name in a new scratch database that is dropped at program exit."""
    database = f"tickloom_{uuid.uuid4().hex}"
    location = create_scratch_folder(spark, "database")
    spark.sql(f"CREATE DATABASE {database} LOCATION :location", {"location": location})
    atexit.register(_drop_scratch_database, spark, database)
    return f"{database}.{name}"


def _drop_scratch_database(spark: SparkSession, database: str) -> None:
    is_running = spark.sparkContext._jsc is not None
    if is_running:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block, so long-running jobs do not accumulate them."""
    tracked_paths: list[TempPath] = []
    token = _scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for folder in tracked_paths:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read the result back.

    This truncates the lineage, and the data survives executor loss. Subsequent reads benefit from
    column pruning, and the planner has accurate size statistics when choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in the block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
