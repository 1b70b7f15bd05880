"""Salted joins that distribute hot keys across tasks, regardless of how adaptive query execution changes the plan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidevault.operators.groups import bucket_count
from tidevault.operators.rows import all_not_null
from tidevault.storage.scratch import leaves_only_its_result, materialize


@dataclass(frozen=True)
class HotKeys:
    """Values of `key` with more rows than an average shuffle partition, and their salt bucket counts (`_pieces`).

    There are always fewer hot keys than partitions, so they are safe to broadcast.
    """

    key: str
    values: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> HotKeys:
        """Detect hot keys from exact counts, in a single scan of the key column."""
        return cls(key, _count_salts_per_key(rows.where(all_not_null(key)), key))

    def left_join(
        self, rows: DataFrame, other_df: DataFrame, salt_column: str
    ) -> DataFrame:
        """Left-join `other_df`, salting hot keys by `salt_column` and replicating their matches to each salt bucket."""
        hot_keys_df = broadcast(self.values)
        num_salts = coalesce("_pieces", lit(1))
        salted_df = rows.join(hot_keys_df, self.key, "left").withColumn(
            "_piece", pmod(xxhash64(salt_column), num_salts)
        )
        replicated_df = other_df.join(hot_keys_df, self.key, "left").withColumn(
            "_piece", explode(sequence(lit(0), num_salts - 1))
        )
        return (
            salted_df.drop("_pieces")
            .join(replicated_df.drop("_pieces"), [self.key, "_piece"], "left")
            .drop("_piece")
        )


@leaves_only_its_result
def _count_salts_per_key(rows: DataFrame, key: str) -> DataFrame:
    counts_df = materialize(rows.groupBy(key).agg(count("*").alias("_rows")))
    rows_per_partition = max(
        (counts_df.agg(F.sum("_rows")).first()[0] or 0) / bucket_count(rows), 1
    )
    return counts_df.select(
        key, ceil(col("_rows") / rows_per_partition).alias("_pieces")
    ).where("_pieces > 1")
