"""DataFrame operators shared by the loaders and reports."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, max_by, min_by, struct

from tidevault.functions.sql_text import let, struct_sql
from tidevault.functions.times import instant


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls and skipping None inputs."""
    present_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        present_dfs,
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame of configuration rows from plan literals, to avoid starting a Python worker."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _pick_per_key(df, key, order_by, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _pick_per_key(df, key, order_by, max_by)


def _pick_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable,
) -> DataFrame:
    value_columns_sql = ", ".join(f"`{name}`" for name in df.columns if name not in key)
    selected_row = agg_func(expr(f"struct({value_columns_sql})"), struct(*order_by))
    return df.groupBy(*key).agg(selected_row.alias("_row")).select(*key, "_row.*")


def anti_join(
    df: DataFrame, other_df: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `other_df`, using null-safe equality."""
    return df if other_df is None else _filter_by_keys(df, other_df, key, "left_anti")


def semi_join(
    df: DataFrame | None, other_df: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    """Return the rows whose key is in `other_df`, using null-safe equality, or None if `df` is None."""
    return (
        None
        if df is None
        else _filter_by_keys(df, other_df.select(*key).distinct(), key, "left_semi")
    )


def filter_new_rows(
    batch_df: DataFrame, existing_df: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Apply `anti_join` to a batch against a much larger table. The batch is read twice.

    A plain anti join shuffles the whole table. Pre-filtering it by a small batch's keys requires only a scan.
    """
    return anti_join(batch_df, semi_join(existing_df, batch_df, key), key)


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.selectExpr(*(f"`{name}` AS `_other_{name}`" for name in key))
    join_condition = reduce(
        operator.and_, (expr(f"`{name}` <=> `_other_{name}`") for name in key)
    )
    return df.join(keys_df, join_condition, how)


def left_join(df: DataFrame, key: str, *other_dfs: DataFrame) -> DataFrame:
    """Left-join each of `other_dfs`. Rows with a null join key bypass the shuffle to avoid skewing one task."""
    joined_df = reduce(
        lambda left, right: left.join(right, key, "left"),
        other_dfs,
        df.where(all_not_null(key)),
    )
    return union_all([joined_df, df.where(~all_not_null(key))])


def get_time_bounds(df: DataFrame, column: str) -> tuple[Column, Column] | None:
    """Return a time column's min and max as literals for pruning other scans, or None if it has no values."""
    min_time, max_time = df.agg(F.min(column), F.max(column)).first()
    return None if min_time is None else (instant(min_time), instant(max_time))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, str], bindings: Mapping[str, str] | None = None
) -> DataFrame:
    """Add columns from expensive SQL expressions, which can reference `bindings` by name.

    Catalyst inlines a projected expression into every downstream filter that references it, but cannot push
    those filters through a generator. Generating the columns from a one-element array avoids re-evaluation.
    """
    return df.selectExpr(
        "*", f"inline_outer(array({let(bindings or {}, struct_sql(columns))}))"
    )
