"""Assign records to weighted shards by rendezvous hashing, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    lit,
    ln,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tidevault.llm.corpus import (
    read_corpus,
    text_bytes,
    unnest_input_columns,
    nest_input_columns,
)
from tidevault.operators.groups import hash_range_bucket, with_running_total

# A mapping from shard id to weight, or a count of equally weighted shards numbered from 0.
Shards = Mapping[int, float] | int


def shard_for_key(key: Column | str, shards: Shards, seed: int = 0) -> Column:
    """Return the shard with the highest score -weight / ln u, where u in (0, 1) is a hash of the key and shard.

    Shards receive keys in proportion to their weights, and each score is independent of the other shards. Adding
    a shard or raising its weight therefore only moves keys into it, and removing one only moves its own keys.
    Null keys are hashed like any other, and ties go to the higher shard id.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if min(weights.values(), default=0) < 0 or not any(weights.values()):
        raise ValueError("no weight may be negative, and one must be positive")
    shards_sql = ", ".join(
        f"({shard:d} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
    )

    def score_shard(candidate: Column) -> Column:
        uniform_hash = (
            shiftrightunsigned(xxhash64(lit(seed), key, candidate["shard"]), 12) + 0.5
        ) / 2**52
        return struct(
            (-candidate["weight"] / ln(uniform_hash)).alias("score"),
            candidate["shard"].alias("shard"),
        )

    # The result is never null. Coalesce marks it non-nullable, so joins on the shard skip a null check that would
    # compute the scores twice.
    return coalesce(
        array_max(transform(expr(f"array({shards_sql})"), score_shard))["shard"], lit(0)
    )


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each record's `shard` and `slot`, a consecutive zero-based index within the shard ordered by key hash.

    Only the key column is used. Rows with equal keys, including null, get the same shard and adjacent slots.
    """
    key_hash = xxhash64(lit(seed), key)
    sharded_df = nest_input_columns(
        df, shard=shard_for_key(key, shards, seed), order=key_hash, key=col(key)
    )
    indexed_df = with_running_total(
        sharded_df,
        "slot",
        "shard",
        hash_range_bucket(sharded_df, col("order")),
        ["order", "key"],
    )
    return unnest_input_columns(indexed_df, "shard", "slot")


def find_shard_moves(
    df: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the records that move when resharding, with `from_shard` and `to_shard`. Requires no shuffle."""
    shard_columns = {
        "from_shard": shard_for_key(key, old_shards, seed),
        "to_shard": shard_for_key(key, new_shards, seed),
    }
    return df.withColumns(shard_columns).where("from_shard != to_shard")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_task: int = 100_000
) -> None:
    """Write the result of `assign_shards` as a new Parquet table, partitioned by shard and sorted within files."""
    repartitioned_df = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_task)
    )
    repartitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, and the shard it would get if one more shard were added."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(docs, shards).withColumn(
        "grown_shard", shard_for_key("doc_id", shards + 1)
    )
