"""The raw lake: an append-only copy of the change log as text, partitioned by arrival date and source database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    try_subtract,
    when,
    xxhash64,
)

from tidevault.cdc.messages import (
    MESSAGE_ID_COLUMNS,
    in_topics,
    parse_messages,
    service_name,
    before_after_json_sql,
    table_name,
    exclude_stored_messages,
)
from tidevault.functions.times import (
    SECOND,
    DateRange,
    day_of,
    epoch_millis,
    from_epoch_millis,
    now,
    floor_timestamp,
)
from tidevault.model import shop_model
from tidevault.sources.tables import read_log
from tidevault.storage.scratch import materialize
from tidevault.storage.store import TableStore, Transaction
from tidevault.storage.upkeep import list_folders_for_days

LAKE_TABLE = "events_raw"
PARTITION_COLUMNS = ["kafka_date", "source_db"]
# Columns exposed to lake readers. The table also has the partition date and a few monitoring columns.
EVENT_COLUMNS = (
    *MESSAGE_ID_COLUMNS,
    "kafka_timestamp",
    "event_ts_ms",
    "event_timestamp",
    "event_type",
    "source_db",
    "source_table",
    "key_json",
    "before_json",
    "after_json",
    "record_json",
    "load_timestamp",
)
OPERATIONS = {"creates": "c", "updates": "u", "deletes": "d", "rereads": "r"}
TARGET_FILE_BYTES = 256 << 20
# Stored rows expand about tenfold during a task's sort, so small partitions share a task only up to this size.
_BYTES_PER_TASK = 16 << 20


def get_lake_store(spark: SparkSession, target: str | None) -> TableStore:
    """Return the table store for the warehouse's lake area."""
    return TableStore(spark, target).area("lake")


def filter_lake_messages(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Filter messages to the given topics, excluding tombstones."""
    return messages.where(in_topics(topics) & col("value_bytes").isNotNull())


def lake_rows(messages: DataFrame) -> DataFrame:
    """Build one lake row per message. The lake records what was sent, so envelopes with invalid keys are parsed too."""
    event_ts_ms = coalesce("source_ts_ms", "envelope_ts_ms")
    return parse_messages(
        messages, "string", before_after_json_sql(), open_despite_key=True
    ).select(
        *MESSAGE_ID_COLUMNS,
        col("kafka_ts").alias("kafka_timestamp"),
        event_ts_ms.alias("event_ts_ms"),
        coalesce(
            floor_timestamp(from_epoch_millis(event_ts_ms), SECOND), "kafka_ts"
        ).alias("event_timestamp"),
        col("op").alias("event_type"),
        table_name().alias("source_table"),
        make_valid_utf8(col("key_bytes").cast("string")).alias("key_json"),
        col("image.before").alias("before_json"),
        col("image.after").alias("after_json"),
        make_valid_utf8(col("value_bytes").cast("string")).alias("record_json"),
        now().alias("load_timestamp"),
        "key_bytes",
        length("value_bytes").alias("value_size"),
        col("error").isNotNull().alias("is_broken"),
        try_subtract(epoch_millis("kafka_ts"), "event_ts_ms").alias("lag_ms"),
        day_of("kafka_ts").alias("kafka_date"),
        service_name().alias("source_db"),
    )


def append_to_lake(
    transaction: Transaction, messages: DataFrame, topics: Sequence[str]
) -> DataFrame:
    """Append new messages to the lake, creating the table if needed, and return the appended rows."""
    stored = transaction.read_if_exists(LAKE_TABLE)
    if stored is not None:
        stored = stored.withColumnRenamed("kafka_timestamp", "kafka_ts")
    new_messages = exclude_stored_messages(
        filter_lake_messages(messages, topics), stored, day_column="kafka_date"
    )
    # A single shuffle co-locates duplicates, limits the files per partition and splits large partitions across tasks.
    range_columns = ["_day", *MESSAGE_ID_COLUMNS]
    clustered = (
        new_messages.withColumn("_day", day_of("kafka_ts"))
        .repartitionByRange(*range_columns)
        .dropDuplicates(range_columns)
    )
    return transaction.append(LAKE_TABLE, lake_rows(clustered), PARTITION_COLUMNS)


def profile_partitions(lake: DataFrame) -> DataFrame:
    """Compute control totals, file count and total file size for each partition of a stored lake."""
    file_stats = lake.groupBy(
        *PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size"
    ).agg(
        count("*").alias("row_count"),
        F.sum("value_size").alias("value_size"),
        F.sum(col("kafka_offset").cast("decimal(38,0)")).alias("offset_sum"),
    )
    return file_stats.groupBy(*PARTITION_COLUMNS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "value_size", "offset_sum", "file_size")
        ),
        count("*").cast("int").alias("files"),
    )


def compact_lake(
    store: TableStore,
    days: DateRange | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    grace_seconds: float = 0.0,
) -> DataFrame:
    """Compact the lake's files, optionally within a date range, and return a per-partition report.

    The new files replace the old ones in a single commit, and only if their control totals match.
    Old files written through the same `store` object are deleted once they have been unreferenced for
    `grace_seconds`. Files from other runs are left to a retention job; `find_unreferenced_folders` lists them.
    """
    control_totals = ["row_count", "value_size", "offset_sum"]
    with store.transaction() as transaction:
        folders = list_folders_for_days(transaction, LAKE_TABLE, days)
        lake = transaction.read(LAKE_TABLE, folders)
        stats_before = materialize(profile_partitions(lake))
        compacted = transaction.append(
            LAKE_TABLE,
            _repartition_for_file_size(lake, stats_before, target_file_bytes),
            replacing=folders,
        )
        stats_after = materialize(profile_partitions(compacted))
        report = stats_before.select(
            *PARTITION_COLUMNS, *control_totals, col("files").alias("files_before")
        ).join(
            stats_after.select(
                *PARTITION_COLUMNS, *control_totals, col("files").alias("files_after")
            ),
            PARTITION_COLUMNS + control_totals,
            "full",
        )
        if not report.where("files_before IS NULL OR files_after IS NULL").isEmpty():
            raise RuntimeError(
                "compaction would change the lake's rows, so it was not committed"
            )
    store.discard_own_replaced(grace_seconds)
    return report


def _repartition_for_file_size(
    lake: DataFrame, partition_stats: DataFrame, target_file_bytes: int
) -> DataFrame:
    """Repartition each lake partition into one hash bucket per target output file."""
    target_file_count = greatest(floor(col("file_size") / target_file_bytes), lit(1))
    file_counts = partition_stats.select(
        *PARTITION_COLUMNS, target_file_count.alias("_files")
    )
    total_bytes, total_files = (
        total or 0
        for total in partition_stats.agg(
            F.sum("file_size"), F.sum(target_file_count)
        ).first()
    )
    # Output files are assigned to tasks by hash; extra tasks reduce collisions.
    num_tasks = max(
        min(total_bytes // _BYTES_PER_TASK, 4 * total_files),
        lake.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        lake.join(file_counts, PARTITION_COLUMNS)
        .repartition(
            num_tasks, *PARTITION_COLUMNS, pmod(xxhash64(*MESSAGE_ID_COLUMNS), "_files")
        )
        .sortWithinPartitions(*PARTITION_COLUMNS, "topic", "kafka_timestamp")
        .drop("_files")
    )


def aggregate_daily_activity(lake: DataFrame) -> DataFrame:
    """Aggregate operation counts, distinct keys and maximum delivery lag by arrival date and source table.

    Malformed messages are counted in `others`, regardless of their operation code.
    """
    is_valid = ~col("is_broken")
    operation = when(is_valid, col("event_type"))
    return lake.groupBy(*PARTITION_COLUMNS, "source_table").agg(
        *(count_if(operation == code).alias(name) for name, code in OPERATIONS.items()),
        (count("*") - count_if(operation.isin(*OPERATIONS.values()))).alias("others"),
        count_distinct("key_bytes").alias("distinct_keys"),
        F.max(when(is_valid, col("lag_ms"))).alias("max_lag_ms"),
    )


def lake_daily_activity(
    spark: SparkSession, data_dir: str | None, target: str | None = None
) -> DataFrame:
    """Count daily operations per source table in the lake, first ingesting the log from `data_dir` if given."""
    store = get_lake_store(spark, target)
    if data_dir:
        with store.transaction() as transaction:
            append_to_lake(transaction, read_log(spark, data_dir), shop_model().topics)
    return aggregate_daily_activity(store.read(LAKE_TABLE))
