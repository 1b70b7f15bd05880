"""SparkSession setup with the recommended configuration for the library's jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Performance tuning only; correctness doesn't depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Parsing is CPU-bound and the log compresses 10x, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # With one task per folder, task startup takes longer than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Each vault batch runs the same large set of stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_holders: Counter[tuple] = Counter()
_previous_settings: dict[tuple, dict[str, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("tidevault").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings until the last `with` block using the same overrides, in any thread, exits."""
    override_key = id(spark), *settings.items()
    with _overrides_lock:
        if not _holders[override_key]:
            _previous_settings[override_key] = {
                name: spark.conf.get(name, None) for name in settings
            }
            _apply_settings(spark, settings)
        _holders[override_key] += 1
    try:
        yield
    finally:
        with _overrides_lock:
            _holders[override_key] -= 1
            if not _holders[override_key]:
                _apply_settings(spark, _previous_settings.pop(override_key))


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
