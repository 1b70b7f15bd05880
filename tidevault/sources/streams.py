"""Streaming readers for the CDC log and the table extracts, from files or directly from Kafka."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidevault.functions.times import to_utc
from tidevault.sources.tables import LOG_TABLE, SCHEMAS, table_path
from tidevault.storage.files import FileSystem

BROKER_SCHEME = "kafka://"
MAX_FILES_PER_BATCH = 1000
MAX_OFFSETS_PER_BATCH = 10_000


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream an input table's files, oldest first, using its declared schema."""
    path = table_path(data_dir, name)
    if FileSystem(spark, path).is_file(path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    # The default maxFileAge would silently skip late-arriving files with a week-old modification time.
    options = {"maxFilesPerTrigger": max_files, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def stream_log(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    max_files: int = MAX_FILES_PER_BATCH,
    max_offsets: int = MAX_OFFSETS_PER_BATCH,
    skip_expired: bool = False,
) -> DataFrame:
    """Stream the topics from their earliest offsets. `source` is a data folder or `kafka://host:port,host:port`.

    Reading from Kafka requires Spark's Kafka connector on the classpath. If unread offsets have expired, the
    stream fails unless `skip_expired` is set; skipped offsets are reported by `find_offset_gaps`.
    """
    if str(source).startswith(BROKER_SCHEME):
        options = build_kafka_options(source, topics, max_offsets, skip_expired)
        return normalize_kafka_records(spark.readStream.load(format="kafka", **options))
    return stream_table(spark, source, LOG_TABLE, max_files).where(
        col("topic").isin(*topics)
    )


def build_kafka_options(
    source: str, topics: Sequence[str], max_offsets: int, skip_expired: bool
) -> dict[str, object]:
    """Build the Kafka source options from the `stream_log` arguments."""
    return {
        "kafka.bootstrap.servers": source.removeprefix(BROKER_SCHEME),
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": not skip_expired,
        "maxOffsetsPerTrigger": max_offsets,
    }


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the schema of the archived CDC log."""
    return records.select(
        "topic",
        col("partition").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        to_utc("timestamp").alias("kafka_ts"),
        col("key").alias("key_bytes"),
        col("value").alias("value_bytes"),
    )
