"""Exact quantiles for groups of any size. Spark's built-in `percentile` holds an entire group in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tidevault.operators.timeline import Timeline, running_sum, total
from tidevault.storage.scratch import materialize


def summarize_distribution(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return the `size`, `mean` and quantiles of non-null values per key. Quantile q is at rank ceil(q * size)."""
    frequencies = materialize(
        df.where(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("_n"))
    )
    ranked = Timeline.of(frequencies, keys, [column]).scan(
        _reached=running_sum(col("_n")), _size=total(col("_n"))
    )

    def quantile(q: Fraction) -> Column:
        return F.min(
            when(
                col("_reached") * q.denominator >= col("_size") * q.numerator,
                col(column),
            )
        )

    return ranked.rows.groupBy(*keys).agg(
        F.sum("_n").alias("size"),
        (F.sum(col(column).cast("double") * col("_n")) / F.sum("_n")).alias("mean"),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
    )
