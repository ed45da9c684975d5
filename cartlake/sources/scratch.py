"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import files

_folders_by_df: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)
_intermediate_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("steps")


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder accessible to all executors. It is deleted when the application exits."""
    return _new_folder(spark, label).path


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    Like a checkpoint, this truncates the lineage. Unlike a checkpoint, it also gives Spark accurate
    size statistics, so downstream joins broadcast the table exactly when it is small.
    """
    folder = _new_folder(rows.sparkSession, "step")
    try:
        rows.write.parquet(f"{folder.path}/rows", compression=codec)
    except BaseException:
        folder.remove()
        raise
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/rows"
    )
    _folders_by_df[materialized_df] = folder
    _intermediate_folders.get([]).append(folder)
    return materialized_df


def materialize_result(build: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate tables it materialized."""
    intermediates: list[files.TemporaryFolder] = []
    token = _intermediate_folders.set(intermediates)
    try:
        result = materialize(build(*args))
        intermediates.remove(_folders_by_df[result])
    finally:
        _intermediate_folders.reset(token)
        for folder in intermediates:
            folder.remove()
    _intermediate_folders.get([]).append(_folders_by_df[result])
    return result


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read again."""
    for df in dfs:
        _folders_by_df.pop(df).remove()


@contextmanager
def materialized(rows: DataFrame, codec: str | None = None) -> Iterator[DataFrame]:
    """Materialize `rows` and release them on exit, so repeated steps do not accumulate files."""
    materialized_df = materialize(rows, codec)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def _new_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    return files.make_temporary_folder(spark, _shared_root(spark), f"cartlake-{label}")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
