"""ID assignment and top-N ranking that never sort a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tidevault.storage.scratch import materialize


def dense_ids(rows: DataFrame, column: str, id_column: str) -> DataFrame:
    """Assign consecutive IDs, starting at 1, to a column's distinct values in ascending order.

    Each range partition is numbered independently. The driver collects only per-partition statistics to compute offsets.
    """
    sorted_df = (
        rows.select(column)
        .distinct()
        .repartitionByRange(column)
        .sortWithinPartitions(column)
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    start_ids = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    for (partition_id, min_id, _), start_id in zip(
        partition_stats, start_ids, strict=False
    ):
        offsets[partition_id] = start_id - min_id
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return indexed_df.selectExpr(f"`{column}`", f"_id + {offset_sql} AS `{id_column}`")


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based `position` column.

    Spark applies the group limit within each task before the shuffle, which limits skew from hot keys.
    """
    position = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("position", position).where(col("position") <= n)
