"""Validate a job's result against its reference SQL or brute-force implementation, whichever is available."""

from __future__ import annotations

import pyarrow as pa

from tests.support import expected_marts

BRUTE_FORCE |= expected_marts.EXPECTED


def _align_types(expected: pa.Table, result: pa.Table) -> list[pa.DataType]:
    """Return the expected types, using the result's list types because the engines declare list elements differently."""
    type_pairs = zip(expected.schema.types, result.schema.types, strict=True)
    return [
        actual_type if pa.types.is_list(expected_type) else expected_type
        for expected_type, actual_type in type_pairs
    ]
