"""As-of join: matches each row to the history record in effect at the row's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tidevault.operators.rows import all_not_null, union_all
from tidevault.operators.timeline import Timeline, last_non_null


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, time_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add an `in_force` struct with the key's latest history record at or before `time_col`, or null if none exists.

    `order_by` must start with the history's time column. Both sides are unioned into one timeline, so cost scales
    with their combined size, whereas a range join would compare each row with every history record for its key.
    """
    right_df = history.where(all_not_null(key, order_by[0])).select(
        key,
        col(order_by[0]).alias("_time"),
        struct(*order_by).alias("_order"),
        struct("*").alias("_entry"),
    )
    # History records have a null `_row_hash`, so they sort first on ties. The hash also lets ties span partitions.
    left_df = df.select(
        key,
        col(time_col).alias("_time"),
        F.hash("*").alias("_row_hash"),
        struct("*").alias("_row"),
    )
    return (
        Timeline.of(
            union_all([right_df, left_df]), [key], ["_time", "_row_hash", "_order"]
        )
        .scan(in_force=last_non_null(col("_entry")))
        .rows.where(all_not_null("_row_hash"))
        .select("_row.*", "in_force")
    )
