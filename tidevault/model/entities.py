"""Immutable definitions of source tables and the vault tables they feed."""

from __future__ import annotations

from dataclasses import dataclass, replace

from tidevault.functions.field_types import FieldType


@dataclass(frozen=True)
class Field:
    """A typed field of a CDC row image, stored as `name`. `sent_as` is the source field name, if different."""

    name: str
    type: FieldType
    sent_as: str | None = None

    @property
    def member(self) -> str:
        return self.sent_as or self.name


@dataclass(frozen=True)
class Source:
    """A source system whose database publishes change events."""

    code: str
    name: str
    description: str | None = None
    schema: str = "public"


@dataclass(frozen=True)
class Hub:
    """A vault table holding the business keys of one entity."""

    entity: str
    key: Field

    @property
    def name(self) -> str:
        return f"hub_{self.entity}"

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def hubs(self) -> tuple[Hub, ...]:
        return (self,)

    @property
    def key_columns(self) -> list[str]:
        return [self.key.name]


@dataclass(frozen=True)
class Link:
    """A relationship between two or more entities."""

    name: str
    hubs: tuple[Hub, ...]

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def key_columns(self) -> list[str]:
        return [hub.key.name for hub in self.hubs]


@dataclass(frozen=True)
class Satellite:
    """The attribute history of a parent hub or link.

    `tracked` lists the attributes whose changes create a new version; empty means all of them.
    An `insert_only` satellite stores each distinct record once and never end-dates a row.
    An `only_when_sent` satellite skips row images that contain none of its attribute fields, which is useful
    for attributes added to the source schema later.
    With `raw_hash`, change detection hashes the undecoded values, as row-by-row loaders do.
    Multiple source tables can feed one satellite by declaring it identically.
    """

    name: str
    parent: Hub | Link
    attributes: tuple[Field, ...]
    tracked: tuple[str, ...] = ()
    insert_only: bool = False
    only_when_sent: bool = False
    raw_hash: bool = False

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.tracked) - set(self.attribute_names)):
            raise ValueError(
                f"{self.name} tracks attributes that it doesn't have: {unknown}"
            )
        if self.raw_hash and self.tracked:
            raise ValueError(
                f"{self.name} can't track some attributes and hash all raw ones"
            )

    @property
    def attribute_names(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def compared_names(self) -> list[str]:
        return list(self.tracked) or self.attribute_names


# Any vault table.
Target = Hub | Link | Satellite


@dataclass(frozen=True)
class KeyField:
    """The source fields holding an entity's business key. Multiple `names` are coalesced in order."""

    hub: Hub
    names: tuple[str, ...]

    @property
    def fields(self) -> list[Field]:
        return [Field(name, self.hub.key.type) for name in self.names]


@dataclass(frozen=True)
class SourceTable:
    """A CDC source table with its own topic."""

    source: Source
    name: str
    keys: tuple[KeyField, ...]
    links: tuple[Link, ...] = ()
    satellites: tuple[Satellite, ...] = ()

    @property
    def topic(self) -> str:
        return f"{self.source.code}.{self.source.schema}.{self.name}"

    @property
    def parent(self) -> Hub | Link:
        """The hub or link a change event describes: the first satellite's parent, or else the first key's hub."""
        return self.satellites[0].parent if self.satellites else self.keys[0].hub

    @property
    def key_columns(self) -> list[str]:
        return [key.hub.key.name for key in self.keys]

    @property
    def attributes(self) -> list[Field]:
        return list(
            dict.fromkeys(
                field for satellite in self.satellites for field in satellite.attributes
            )
        )

    @property
    def fields(self) -> list[Field]:
        """All fields loaded from a row image: key fields, including their aliases, followed by attributes."""
        key_fields = [field for key in self.keys for field in key.fields]
        return list(dict.fromkeys(key_fields + self.attributes))


@dataclass(frozen=True)
class Model:
    """All source tables of one vault."""

    tables: tuple[SourceTable, ...]

    @property
    def topics(self) -> list[str]:
        return [table.topic for table in self.tables]

    @property
    def sources(self) -> list[Source]:
        return list(dict.fromkeys(table.source for table in self.tables))

    @property
    def hubs(self) -> list[Hub]:
        return list(
            dict.fromkeys(key.hub for table in self.tables for key in table.keys)
        )

    @property
    def links(self) -> list[Link]:
        return list(
            dict.fromkeys(link for table in self.tables for link in table.links)
        )

    @property
    def satellites(self) -> list[Satellite]:
        return list(
            dict.fromkeys(
                satellite for table in self.tables for satellite in table.satellites
            )
        )

    @property
    def targets(self) -> list[Target]:
        return [*self.hubs, *self.links, *self.satellites]

    def table(self, name: str) -> SourceTable:
        """Return the source table with the given name or topic."""
        matches = [table for table in self.tables if name in (table.name, table.topic)]
        if len(matches) != 1:
            raise KeyError(f"{name!r} names {len(matches)} source tables of the model")
        return matches[0]

    def target(self, name: str) -> Target:
        """Return the hub, link or satellite with the given name."""
        return {target.name: target for target in self.targets}[name]

    def feeds(self, target: Target) -> list[SourceTable]:
        """Return the source tables whose changes are loaded into `target`."""
        return [
            table
            for table in self.tables
            if target
            in (*(key.hub for key in table.keys), *table.links, *table.satellites)
        ]

    def only(self, *names: str) -> Model:
        """Return a copy of the model restricted to the named source tables."""
        return replace(self, tables=tuple(self.table(name) for name in names))
