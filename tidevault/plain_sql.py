"""Reference implementations of selected jobs, written in DuckDB SQL over the input tables.

Each query is stored next to its job as `<job>.sql`. The queries favor obvious correctness over scalability,
and the tests compare job output against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job with its default settings, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text("utf-8") if sql_path.exists() else None
