"""Scratch space in the cluster's shared checkpoint folder, where data survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidevault.storage.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Folders are only exposed to readers after the write returns, so the _SUCCESS marker is unnecessary overhead.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Stored as a Spark local property so that `for_each` worker threads inherit it.
_SCOPE_PROPERTY = "tidevault.scratchScope"
_app_scratch_folders: dict[str, str] = {}
_app_scratch_folders_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, cleaned up when the enclosing `scratch_scope` or the application exits."""
    checkpoint_folder = get_checkpoint_folder(spark)
    with _app_scratch_folders_lock:
        if checkpoint_folder not in _app_scratch_folders:
            _app_scratch_folders[checkpoint_folder] = FileSystem(
                spark, checkpoint_folder
            ).make_temporary_folder(checkpoint_folder, "tidevault")
    scope_folder = (
        spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
        or _app_scratch_folders[checkpoint_folder]
    )
    return f"{scope_folder}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder for the `with` block and delete it recursively on exit."""
    sc = spark.sparkContext
    folder = scratch_path(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        FileSystem(spark, folder).remove_own(folder)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back. If given, `path` must be an unused `scratch_path`.

    This truncates the lineage like a checkpoint. Downstream reads also get column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "rows")
    df.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def leaves_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = scratch_path(df.sparkSession, "result")
        with scratch_scope(df.sparkSession):
            return materialize(operator(df, *args, **kwargs), result_path)

    return wrapper
