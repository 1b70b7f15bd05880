"""Reads an entity model from TOML, JSON or YAML. See `shop.toml` in this package for the format."""

from __future__ import annotations

import json
import re
import tomllib
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import cache, reduce
from importlib import resources
from pathlib import Path

from tidevault.functions.field_types import parse_type
from tidevault.model.entities import (
    Field,
    Hub,
    KeyField,
    Link,
    Model,
    Satellite,
    Source,
    SourceTable,
)
from tidevault.model.settings import validate_settings
from tidevault.model.table_list import from_table_list, is_table_list

# Metadata columns of change tables and vault tables. An attribute whose source field has one of these
# names must be renamed and mapped to that field with `sent_as`.
RESERVED_COLUMNS = (
    "topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "op",
    "event_ts_ms",
    "is_deleted",
    "source_system_id",
    "version",
    "effective_from",
    "effective_to",
    "is_current",
    "hash_diff",
    "loaded_at",
    "load_id",
    "before",
)


def shop_model() -> Model:
    """Return the online shop model: twelve topics feeding seven hubs, seven links and twelve satellites."""
    return bundled_model("shop")


@cache
def bundled_model(*names: str) -> Model:
    """Load a model from the files shipped with the library; later files extend earlier ones."""
    return load_model(*names)


def load_model(*paths: str | Path) -> Model:
    """Load a model from TOML, JSON or YAML files, merged in order. A name with no extension is a bundled model."""
    return parse_model(*(_read_document(Path(path)) for path in paths))


def _read_document(path: Path) -> Mapping:
    if not path.suffix:
        return tomllib.loads(
            (resources.files(__package__) / f"{path}.toml").read_text("utf-8")
        )
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    if path.suffix not in parsers:
        raise ValueError(f"{path} must end in one of {sorted(parsers)}")
    return parsers[path.suffix](path.read_text("utf-8"))


def _parse_yaml(text: str) -> Mapping:
    try:
        import yaml
    except ImportError as exc:
        raise ValueError("reading a model from YAML needs PyYAML") from exc
    return yaml.safe_load(text)


def parse_model(*documents: Mapping) -> Model:
    """Build a model from parsed config documents. Raises `ValueError` if the model is invalid."""
    document = reduce(
        _merge_config,
        (from_table_list(doc) if is_table_list(doc) else doc for doc in documents),
        {},
    )
    validate_settings(
        document, "the model", optional="system_columns entities links sources"
    )
    hubs = {
        entity: Hub(
            _validate_identifier(entity),
            _parse_field(
                validate_settings(spec, entity, "key", "type")["key"],
                spec.get("type", "text"),
            ),
        )
        for entity, spec in document.get("entities", {}).items()
    }
    links = {
        name: Link(
            _validate_identifier(name),
            tuple(_look_up(hubs, entity, name) for entity in entities),
        )
        for name, entities in document.get("links", {}).items()
    }
    system_columns = set(document.get("system_columns", ()))
    tables = []
    for code, spec in document.get("sources", {}).items():
        validate_settings(spec, code, optional="name schema tables")
        schema = _validate_identifier(spec.get("schema", "public"))
        source = Source(
            _validate_identifier(code),
            spec.get("name", code),
            spec.get("description"),
            schema,
        )
        for name, table_spec in spec.get("tables", {}).items():
            tables.append(
                _parse_table(
                    source,
                    _validate_identifier(name),
                    table_spec,
                    hubs,
                    links,
                    system_columns,
                )
            )
    model = Model(tuple(tables))
    _validate_model(model)
    return model


def _parse_table(
    source: Source,
    name: str,
    spec: Mapping,
    hubs: Mapping,
    links: Mapping,
    system_columns: set[str],
) -> SourceTable:
    validate_settings(spec, name, optional="keys key_names links satellites")
    for satellite, settings in spec.get("satellites", {}).items():
        validate_settings(
            settings,
            satellite,
            "parent attributes",
            "tracked insert_only only_when_sent raw_hash",
        )
    keys = []
    for entity in spec.get("keys", ()):
        hub = _look_up(hubs, entity, name)
        key_names = spec.get("key_names", {}).get(entity, [hub.key.name])
        keys.append(
            KeyField(
                hub, tuple(_validate_identifier(key_name) for key_name in key_names)
            )
        )
    table_links = tuple(_look_up(links, link, name) for link in spec.get("links", ()))
    parents = {
        parent.name: parent for parent in (*(key.hub for key in keys), *table_links)
    }
    satellites = tuple(
        Satellite(
            name=_validate_identifier(satellite),
            parent=_look_up(parents, settings["parent"], satellite),
            attributes=tuple(
                _parse_field(attribute, field_spec)
                for attribute, field_spec in settings["attributes"].items()
                if attribute not in system_columns
            ),
            tracked=tuple(settings.get("tracked", ())),
            insert_only=settings.get("insert_only", False),
            only_when_sent=settings.get("only_when_sent", False),
            raw_hash=settings.get("raw_hash", False),
        )
        for satellite, settings in spec.get("satellites", {}).items()
    )
    return SourceTable(source, name, tuple(keys), table_links, satellites)


def _validate_model(model: Model) -> None:
    if not model.tables:
        raise ValueError("the model has no source table")
    aux_tables = (
        f"{satellite.name}_{suffix}"
        for satellite in model.satellites
        for suffix in ("changes", "pending")
    )
    _require_distinct(
        "vault tables, unless declared alike,",
        [*(target.name for target in model.targets), *aux_tables],
    )
    _require_distinct("entity keys", (hub.key.name for hub in model.hubs))
    _require_distinct(
        "members, ignoring case,",
        {field.member for table in model.tables for field in table.fields},
    )
    for link in model.links:
        _require_distinct(f"entities of {link.name}", (hub.entity for hub in link.hubs))
        if len(link.hubs) < 2:
            raise ValueError(f"{link.name} needs two entities or more")
    for satellite in model.satellites:
        if not satellite.attributes:
            raise ValueError(
                f"{satellite.name} has no attribute apart from system columns"
            )
    for table in model.tables:
        if not table.keys:
            raise ValueError(f"{table.name} has no key")
        columns = [
            *RESERVED_COLUMNS,
            *table.key_columns,
            *(field.name for field in table.attributes),
        ]
        _require_distinct(f"columns of {table.name}, reserved ones included,", columns)
        for link in table.links:
            if missing := sorted(set(link.key_columns) - set(table.key_columns)):
                raise ValueError(
                    f"{table.name} feeds {link.name} but lacks the keys {missing}"
                )


def _require_distinct(label: str, names: Iterable[str]) -> None:
    counts = Counter(name.lower() for name in names)
    if duplicates := sorted(name for name, count in counts.items() if count > 1):
        raise ValueError(f"the {label} must have different names: {duplicates}")


def _parse_field(name: str, spec: str | Mapping) -> Field:
    if isinstance(spec, Mapping):
        sent_as = validate_settings(spec, name, "type", "sent_as").get("sent_as")
        return Field(
            _validate_identifier(name),
            parse_type(spec["type"]),
            sent_as and _validate_identifier(sent_as),
        )
    return Field(_validate_identifier(name), parse_type(spec))


def _validate_identifier(name: str) -> str:
    """Names end up in SQL and in paths, so only plain identifiers are accepted."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name


def _look_up(definitions: Mapping, name: str, referenced_by: str):
    if name not in definitions:
        raise ValueError(
            f"{referenced_by} refers to {name!r}, which is not one of {sorted(definitions)}"
        )
    return definitions[name]


def _merge_config(base: Mapping, extension: Mapping) -> dict:
    merged = dict(base)
    for key, value in extension.items():
        both_mappings = isinstance(value, Mapping) and isinstance(
            base.get(key), Mapping
        )
        merged[key] = _merge_config(base[key], value) if both_mappings else value
    return merged
