"""Builds the SQL that decodes row images for all tables of an entity model.

A row's fields are collected into one array per declared type, and each array is decoded with that type's decoder.
Output columns are shared across tables: every table's second timestamp becomes `_timestamp_2`. As a result, each
decoder appears once in the query plan, and row width depends on the widest table rather than the number of tables.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

from tidevault.cdc.messages import (
    exact_text_sql,
    image_has_field_sql,
    image_field_names_sql,
    verbatim_field_sql,
)
from tidevault.functions.field_types import FieldType, Text
from tidevault.functions.sql_text import let, struct_sql
from tidevault.model import Field, Model, Satellite, SourceTable

# Candidate image fields for a column in one table, in priority order. Empty if the table lacks the column.
SourceFields = Sequence[Field]


def case_by_topic(exprs_by_table: Mapping[SourceTable, str]) -> str:
    """Return a CASE expression that selects each table's expression by topic, or null for other topics."""
    branches = " ".join(
        f"WHEN '{table.topic}' THEN {expr}" for table, expr in exprs_by_table.items()
    )
    return f"CASE topic {branches} END"


def image_type(fields: Iterable[Field]) -> str:
    """Return the SQL type of an undecoded image. Fields are strings, or variants where the JSON type matters."""
    sql_types = {}
    for field in fields:
        if sql_types.get(field.member) != "variant":
            sql_types[field.member] = "variant" if field.type.reads_json else "string"
    return f"struct<{', '.join(f'`{name}`: {sql_type}' for name, sql_type in sql_types.items())}>"


def raw_field_sql(field: Field) -> str:
    """Return SQL that reads a field of an `image_type` struct as decoder input; null if missing or null."""
    return (
        exact_text_sql(_parsed_field_sql(field), repr(field.member))
        if isinstance(field.type, Text)
        else _parsed_field_sql(field)
    )


def _parsed_field_sql(field: Field) -> str:
    """Like `raw_field_sql`, without text correction. Numbers parsed as doubles are re-extracted to avoid rounding."""
    field_sql = f"image.`{field.member}`"
    if not field.type.reads_json:
        return f"string({field_sql})"
    json_sql = f"IF(schema_of_variant({field_sql}) = 'DOUBLE', {verbatim_field_sql(repr(field.member))}, to_json({field_sql}))"
    return f"IF(is_variant_null({field_sql}), NULL, {json_sql})"


def source_field_name_sql(source_fields: SourceFields) -> str:
    """Return SQL for the name of the first non-null source field in the image, if any."""
    return f"CASE {' '.join(f'WHEN {_parsed_field_sql(field)} IS NOT NULL THEN {field.member!r}' for field in source_fields)} END"


def attribute_columns(table: SourceTable) -> dict[str, Field]:
    """Map shared column names to the table's attributes."""
    type_counts = Counter()
    columns = {}
    for field in table.attributes:
        type_counts[field.type] += 1
        columns[f"_{field.type.label}_{type_counts[field.type]}"] = field
    return columns


def presence_flag_column(satellite: Satellite) -> str:
    """Return the name of the column that flags images containing any field of an `only_when_sent` satellite."""
    return f"{satellite.name}_sent"


def presence_flag_columns(table: SourceTable) -> list[str]:
    """Return the `presence_flag_column` of each of the table's `only_when_sent` satellites."""
    return [
        presence_flag_column(satellite)
        for satellite in table.satellites
        if satellite.only_when_sent
    ]


class ImageDecoder:
    """Decodes the row images of a model's tables. Fields in `kept` are also passed through undecoded."""

    def __init__(self, model: Model, kept: Sequence[Field] = ()):
        self.model = model
        self.kept = kept
        self.image_type = image_type(
            [*(field for table in model.tables for field in table.fields), *kept]
        )
        self._columns: dict[FieldType, dict[str, dict[SourceTable, SourceFields]]] = (
            defaultdict(lambda: defaultdict(dict))
        )
        for table in model.tables:
            for key in table.keys:
                self._columns[key.hub.key.type][key.hub.key.name][table] = key.fields
            for column, field in attribute_columns(table).items():
                self._columns[field.type][column][table] = [field]

    def decode(self) -> str:
        """Return SQL that decodes an `image` of `image_type` into a struct. Use `unpack` to flatten it into columns."""
        types_by_label = {field_type.label: field_type for field_type in self._columns}
        raw_arrays = case_by_topic(
            {table: self._raw_arrays(table) for table in self.model.tables}
        )
        typed_arrays = {
            label: f"transform({self._texts(field_type)}, _text -> {field_type.decode('_text')})"
            for label, field_type in types_by_label.items()
        }
        failure_flags = ", ".join(
            f"zip_with(_raw.{label}, _typed.{label}, (_text, _fit) -> _fit IS NULL AND _text IS NOT NULL)"
            for label in types_by_label
        )
        field_names = self._member_names(self._columns)
        bad_fields = f"sort_array(array_distinct(filter({field_names}, (_name, _index) -> _misfits[_index])))"
        key_labels = sorted({hub.key.type.label for hub in self.model.hubs})
        has_key = " OR ".join(
            f"exists(_raw.{label}, _text -> _text IS NOT NULL)" for label in key_labels
        )
        struct_fields = {
            "typed": "_typed",
            "bad_fields": f"IF(array_contains(_misfits, true), {bad_fields}, NULL)",
            "has_members": f"(image IS NOT NULL AND ({has_key} OR array_size({image_field_names_sql()}) > 0)) IS TRUE",
            "kept": struct_sql(
                {field.member: f"image.`{field.member}`" for field in self.kept}
            ),
        }
        for satellite in self.model.satellites:
            if satellite.only_when_sent:
                struct_fields[presence_flag_column(satellite)] = " OR ".join(
                    image_has_field_sql(field.member) for field in satellite.attributes
                )
        return let(
            {
                "_raw": raw_arrays,
                "_typed": struct_sql(typed_arrays),
                "_misfits": f"concat({failure_flags})",
            },
            struct_sql(struct_fields),
        )

    def unpack(self, decoded: str) -> list[str]:
        """Return SQL for a decoded struct's keys, attributes, presence flags, `bad_fields`, `has_image` and `image`."""
        value_exprs = [
            f"get({decoded}.typed.{field_type.label}, {index}) AS `{column}`"
            for field_type, columns in self._columns.items()
            for index, column in enumerate(columns)
        ]
        flags = [
            flag for table in self.model.tables for flag in presence_flag_columns(table)
        ]
        other_fields = [
            *flags,
            "bad_fields",
            "has_members AS has_image",
            "kept AS image",
        ]
        return value_exprs + [f"{decoded}.{field}" for field in other_fields]

    def _suppliers(
        self, table: SourceTable, field_type: FieldType
    ) -> list[SourceFields]:
        """Return the table's source fields for each column of a type, omitting trailing unused columns."""
        fields_per_column = [
            fields_by_table.get(table, [])
            for fields_by_table in self._columns[field_type].values()
        ]
        while fields_per_column and not fields_per_column[-1]:
            fields_per_column.pop()
        return fields_per_column

    def _raw_arrays(self, table: SourceTable) -> str:
        def coalesce_sql(source_fields: SourceFields) -> str:
            return (
                f"coalesce({', '.join(map(_parsed_field_sql, source_fields))})"
                if source_fields
                else "NULL"
            )

        def raw_array_sql(field_type: FieldType) -> str:
            return f"CAST(array({', '.join(map(coalesce_sql, self._suppliers(table, field_type)))}) AS array<string>)"

        return struct_sql(
            {
                field_type.label: raw_array_sql(field_type)
                for field_type in self._columns
            }
        )

    def _texts(self, field_type: FieldType) -> str:
        if not isinstance(field_type, Text):
            return f"_raw.{field_type.label}"
        corrected_sql = exact_text_sql(
            "_read", f"{self._member_names([field_type])}[_index]"
        )
        return f"transform(_raw.{field_type.label}, (_read, _index) -> {corrected_sql})"

    def _member_names(self, field_types: Iterable[FieldType]) -> str:
        """Return SQL for the source field names of the given types' `_raw_arrays`, concatenated in order."""

        def field_name_sql(source_fields: SourceFields) -> str:
            if len(source_fields) > 1:
                return source_field_name_sql(source_fields)
            return repr(source_fields[0].member) if source_fields else "NULL"

        def name_list_sql(table: SourceTable) -> str:
            return ", ".join(
                field_name_sql(fields)
                for field_type in field_types
                for fields in self._suppliers(table, field_type)
            )

        return case_by_topic(
            {
                table: f"array({name_list_sql(table)})"
                for table in self.model.tables
                if name_list_sql(table)
            }
        )
