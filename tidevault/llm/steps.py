"""Materialize operator steps in shared scratch storage, so at most one step is recomputed after an executor loss."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from tidevault.session import session_settings
from tidevault.storage.scratch import leaves_only_its_result, materialize

_STEP_SETTINGS = {
    # Without this, shuffle files from every step accumulate until the next JVM garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize_step(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame to a scratch table with skew join optimization, and clean up its shuffle files."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, path)


def in_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to materialize its result like `materialize_step` and drop intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with session_settings(df.sparkSession, _STEP_SETTINGS):
            return leaves_only_its_result(operator)(df, *args, **kwargs)

    return wrapper
