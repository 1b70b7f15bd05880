"""Helpers for building the SQL expressions used by the parsers and decoders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def let(bindings: Mapping[str, str], body: str) -> str:
    """Return SQL that evaluates each binding once and exposes it by name to later bindings and to `body`.

    SQL has no local variables, but `aggregate` over an empty array passes its initial value to its finish function.
    """
    for name, expr in reversed(bindings.items()):
        body = (
            f"aggregate(array(), {expr}, (_start, _none) -> _start, {name} -> {body})"
        )
    return body


def struct_sql(fields: Mapping[str, str]) -> str:
    """Build a `named_struct` expression from a mapping of field names to SQL expressions."""
    return f"named_struct({', '.join(f'{name!r}, {expr}' for name, expr in fields.items())})"


def string_literal_list(names: Iterable[str]) -> str:
    """Format names as comma-separated SQL string literals. The names are not escaped."""
    return ", ".join(f"'{name}'" for name in names)


def string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote `name` as a single SQL identifier."""
    return f"`{name.replace('`', '``')}`"
