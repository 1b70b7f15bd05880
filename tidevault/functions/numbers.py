"""Exact arithmetic for reporting metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TOTAL_TYPE = "decimal(38,2)"


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, treating nulls as 0. The result has maximum decimal precision to avoid overflow."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)


def rounded_ratio(numerator: str, count: str) -> str:
    """Return SQL that divides `numerator` by a positive `count`, rounding half away from zero to two decimal places.

    Decimal division already rounds its result, so rounding it a second time can be off by a cent.
    """
    return f"((200 * ({numerator}) + IF(({numerator}) < 0, -{count}, {count})) DIV (2 * {count})) * 0.01"
