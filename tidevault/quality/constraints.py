"""Unique, foreign-key and not-null constraint checks for any DataFrame."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, inline
from pyspark.sql.types import StringType, StructField

from tidevault.operators.rows import all_not_null


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of their target table."""


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return duplicate keys with their `row_count`. As in SQL, keys containing a null are never duplicates."""
    return (
        df.where(all_not_null(*key))
        .groupBy(*key)
        .agg(count("*").alias("row_count"), *agg_exprs)
        .where("row_count > 1")
    )


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise `ConstraintError` if any key is duplicated."""
    if duplicate := find_duplicate_keys(df, key).first():
        raise ConstraintError(
            f"{', '.join(key)} must identify a row, but found {duplicate.asDict()}"
        )


def find_orphan_keys(
    child_df: DataFrame, key: Sequence[str], parent_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return foreign keys missing from the parent table, with their `row_count`. Keys containing a null are ignored.

    Child rows are aggregated before the join, so a hot key is looked up only once.
    """
    child_keys_df = (
        child_df.where(all_not_null(*key))
        .groupBy(*key)
        .agg(count("*").alias("row_count"), *agg_exprs)
    )
    return child_keys_df.join(parent_df.select(*key), list(key), "left_anti")


def profile_nulls(df: DataFrame, required_columns: Collection[str]) -> DataFrame:
    """Count nulls and empty strings in a single scan, returning one row per column. Required columns fail on any null."""

    def build_profile_sql(field: StructField) -> str:
        name = field.name
        empty_count_sql = (
            f"count_if(`{name}` = '')"
            if isinstance(field.dataType, StringType)
            else "0L"
        )
        return f"""named_struct('column_name', '{name}', 'row_count', count(*), 'null_rows', count(*) - count(`{name}`),
                                'empty_rows', {empty_count_sql}, 'required', {name in required_columns})"""

    profiles_df = df.selectExpr(
        f"array({', '.join(map(build_profile_sql, df.schema))}) AS profiles"
    )
    return profiles_df.select(inline("profiles")).withColumn(
        "passed", expr("NOT required OR null_rows = 0")
    )
