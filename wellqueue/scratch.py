"""Working storage that outlives executors, in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wellqueue import filesystem
from wellqueue.session import temporary_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage whose contents are deleted when the application exits."""
    return f"{_create_session_dir(spark, get_shared_root(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *more: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate their lineage, so that all downstream reads see the same data.

    The data is written to Parquet and read back, so Spark plans with its actual size. ``checkpoint()`` would keep
    the upstream plan's size estimate, which iterative joins multiply until planning alone takes minutes.
    DataFrames in ``more`` must have the same schema and are appended in sequential jobs.
    """
    path = new_scratch_dir(rows.sparkSession, "rows")
    rows.write.parquet(path)
    for df in more:
        df.write.parquet(path, mode="append")
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    _scoped_tables.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing `materialize` results that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            fs, hadoop_path = filesystem.resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def working_tables() -> Iterator[None]:
    """On success, `release` every table materialised in this context, so that repeated runs do not fill the disk."""
    token = _scoped_tables.set(tables := [])
    try:
        yield
    finally:
        _scoped_tables.reset(token)
    release(*tables)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each job, so that disk usage does not accumulate across sequential jobs."""
    return temporary_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


@cache
def _create_session_dir(spark: SparkSession, root: str) -> str:
    """Create a per-session directory under ``root`` and register only that directory for deletion on exit."""
    path = f"{root}/wellqueue-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
