"""Compare results as multisets of rows, ignoring row order."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from decimal import Decimal

import pyarrow as pa

from tests.support.dataset import Dataset
from tests.support.log_reading import EXACT_CONTEXT


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def parse_json_value(text: str | None) -> object:
    """Parse JSON so that columns with unspecified formatting can be compared by value."""
    return None if text is None else json.loads(text, parse_float=Decimal)


def _sort_key(value: object) -> str:
    if isinstance(value, dict):
        return _sort_key(sorted(value.items()))
    if isinstance(value, list | tuple):
        return repr([_sort_key(item) for item in value if not isinstance(item, float)])
    is_number = type(value) is int or isinstance(value, Decimal)
    return (
        str(EXACT_CONTEXT.plus(value).normalize(EXACT_CONTEXT))
        if is_number
        else repr(value)
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows and their duplicate counts match, ignoring order. Only floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    count_message = f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{count_message}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected), count_message


@dataclass(frozen=True)
class Expected:
    """Brute-force reference implementation of a job. `readers` normalize columns with unspecified formatting."""

    rows: Callable[[Dataset], Iterable[tuple]]
    readers: dict[str, Callable] = field(default_factory=dict)

    def check(self, result: pa.Table, data: Dataset) -> None:
        rows = (
            row | {name: parse(row[name]) for name, parse in self.readers.items()}
            for row in result.to_pylist()
        )
        assert_same_rows((row.values() for row in rows), self.rows(data))
