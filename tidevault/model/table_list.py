"""Reads models in the table-list format commonly used to configure Data Vault DDL generators.

Each source lists its tables, and each table declares the vault tables it defines or references:

    sources:
      - name: billing
        tables:
          - name: invoices
            hub: hub_invoice                 # or hub_ref, with business_key_ref, for another table's hub
            business_key: invoice_no
            business_key_type: VARCHAR(20)
            links: [{name: link_invoice_client, hub_left: hub_invoice, hub_right: hub_client}]
            satellite: sat_invoice           # or sat
            attributes: [{name: amount, type: "DECIMAL(10,2)"}]
          - name: invoice_lines              # a link table
            link: link_invoice_article
            hub_refs: {invoice: hub_invoice, article: hub_article}
            business_keys: {invoice: invoice_no, article: article_no}

Without `business_keys`, the keys of `hub_refs` are the source field names. `hub_refs` can also be a list, such as
`[{hub: hub_invoice, field: invoice_no}, {hub: hub_article, bk_field: article_no}]`.

The format doesn't specify which field holds the foreign key to a link's other hub. The hub's own business key
is used, falling back to the first non-null field in the entity's `reference_names`.
"""

from __future__ import annotations

from collections.abc import Mapping

from tidevault.model.settings import validate_settings

# Foreign key field names for the shop's entities, in order of precedence. A config document can add its own.
REFERENCE_NAMES = {
    "address": [
        "address_external_id",
        "delivery_address_external_id",
        "destination_address_external_id",
    ],
    "warehouse": ["warehouse_code", "origin_warehouse_code", "location_code"],
    "pickup_point": [
        "pickup_point_code",
        "destination_pickup_point_code",
        "location_code",
    ],
}
# Audit and validity columns that are excluded unless a config document overrides `system_columns`.
SYSTEM_COLUMNS = [
    "effective_from",
    "effective_to",
    "is_current",
    "created_at",
    "updated_at",
    "created_by",
    "updated_by",
]
_SATELLITE_OPTIONS = "tracked insert_only only_when_sent raw_hash"
_TABLE_SETTINGS = f"""hub business_key business_key_type hub_ref business_key_ref link hub_refs business_keys unique
    links satellite sat attributes {_SATELLITE_OPTIONS}"""


def is_table_list(document: Mapping) -> bool:
    """Return whether the document uses the table-list format, where `sources` is a list."""
    return isinstance(document.get("sources"), list)


def from_table_list(document: Mapping) -> dict:
    """Convert a table-list document to the library's native config format."""
    _validate_document(document)
    tables = [
        table for source in document["sources"] for table in source.get("tables", ())
    ]
    entities = {
        _entity_name(table["hub"]): {
            "key": table["business_key"],
            "type": table.get("business_key_type", "text"),
        }
        for table in tables
        if "hub" in table
    }
    aliases = {**REFERENCE_NAMES, **document.get("reference_names", {})}
    key_names = {
        entity: [*dict.fromkeys([hub["key"], *aliases.get(entity, ())])]
        for entity, hub in entities.items()
    }
    return {
        "system_columns": document.get("system_columns", SYSTEM_COLUMNS),
        "entities": entities,
        "links": {
            name: link_entities
            for table in tables
            for name, link_entities in _parse_links(table).items()
        },
        "sources": {
            source["name"]: {
                "name": source["name"].replace("_", " ").title(),
                "description": source.get("description"),
                "schema": source.get("schema", "public"),
                "tables": {
                    table["name"]: _convert_table(table, key_names)
                    for table in source.get("tables", ())
                },
            }
            for source in document["sources"]
        },
    }


def _validate_document(document: Mapping) -> None:
    for source in validate_settings(
        document, "the model", "sources", "system_columns reference_names"
    )["sources"]:
        for table in validate_settings(source, "a source", "name", "schema tables").get(
            "tables", ()
        ):
            name = validate_settings(
                table, f"a table of {source['name']}", "name", _TABLE_SETTINGS
            )["name"]
            for kind, required_key in {
                "hub": "business_key",
                "link": "hub_refs",
            }.items():
                if kind in table and required_key not in table:
                    raise ValueError(f"{name} has a {kind} but no {required_key}")
            if not table.keys() & {"hub", "hub_ref", "link"}:
                raise ValueError(f"{name} needs a hub, a hub_ref or a link")
            for link in table.get("links", ()):
                validate_settings(
                    link, f"a link of {name}", "name hub_left hub_right", "unique"
                )
            for attribute in table.get("attributes", ()):
                validate_settings(attribute, f"an attribute of {name}", "name type")


def _entity_name(hub: str) -> str:
    return hub.removeprefix("hub_")


def _parse_link_hubs(table: Mapping) -> list[tuple[str, str | None]]:
    """Return a link table's (hub, key field) pairs. The key field is None if unspecified."""
    hub_refs = table.get("hub_refs", ())
    if isinstance(hub_refs, Mapping):
        return [
            (hub, table.get("business_keys", {}).get(role, role))
            for role, hub in hub_refs.items()
        ]
    valid_refs = (
        validate_settings(ref, f"an end of {table['name']}", "hub", "field bk_field")
        for ref in hub_refs
    )
    return [(ref["hub"], ref.get("field", ref.get("bk_field"))) for ref in valid_refs]


def _parse_links(table: Mapping) -> dict[str, list[str]]:
    hubs_by_link = {
        link["name"]: (link["hub_left"], link["hub_right"])
        for link in table.get("links", ())
    }
    if "link" in table:
        hubs_by_link[table["link"]] = [hub for hub, _ in _parse_link_hubs(table)]
    return {
        name: [_entity_name(hub) for hub in hubs] for name, hubs in hubs_by_link.items()
    }


def _convert_table(table: Mapping, default_key_names: Mapping[str, list[str]]) -> dict:
    primary_hub = table.get("hub") or table.get("hub_ref")
    primary_refs = (
        [(primary_hub, table.get("business_key") or table.get("business_key_ref"))]
        if primary_hub
        else []
    )
    key_fields = {
        _entity_name(hub): field
        for hub, field in [*primary_refs, *_parse_link_hubs(table)]
    }
    links = _parse_links(table)
    satellite = table.get("satellite") or table.get("sat")
    attributes = {
        attribute["name"]: attribute["type"]
        for attribute in table.get("attributes", ())
    }
    satellite_spec = {
        "parent": table.get("link") or primary_hub,
        "attributes": attributes,
    }
    options = {
        name: table[name] for name in _SATELLITE_OPTIONS.split() if name in table
    }
    return {
        "keys": [
            *dict.fromkeys(
                [
                    *key_fields,
                    *(entity for entities in links.values() for entity in entities),
                ]
            )
        ],
        "key_names": {
            **default_key_names,
            **{entity: [field] for entity, field in key_fields.items() if field},
        },
        "links": list(links),
        "satellites": {satellite: satellite_spec | options} if satellite else {},
    }
