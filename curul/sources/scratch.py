"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from curul.session import session_for_dense_table, is_local
from curul.sources.folders import Folder, OwnFolder

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curul-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch path, deleted when the active :func:`scratch_scope` or, if none, the application exits."""
    folder = Folder(spark, get_scratch_root(spark)).reserve("curul")
    scoped_folders = _scope.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so long-running jobs do not accumulate them."""
    scoped_folders: list[OwnFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics,
    so that it broadcasts the result exactly when it is small enough.
    """
    return materialize_with_size(df)[0]


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` the DataFrame and return it with its on-disk size in bytes."""
    path, size_bytes = _write_to_scratch(df)
    return df.sparkSession.read.schema(df.schema).parquet(path), size_bytes


def materialize_dense(df: DataFrame) -> DataFrame:
    """:func:`materialize` a highly compressible DataFrame and read it back with a capped partition size."""
    path, size_bytes = _write_to_scratch(df)
    return (
        session_for_dense_table(df.sparkSession, size_bytes)
        .read.schema(df.schema)
        .parquet(path)
    )


def _write_to_scratch(df: DataFrame) -> tuple[str, int]:
    path = create_scratch_folder(df.sparkSession)
    df.write.mode("append").parquet(path)
    return path, Folder(df.sparkSession, path).size_of("")
