"""The entity model: which topics exist, and which hubs, links and satellites each one feeds."""

from tidevault.model.config import bundled_model, load_model, parse_model, shop_model
from tidevault.model.entities import (
    Field,
    Hub,
    KeyField,
    Link,
    Model,
    Satellite,
    Source,
    SourceTable,
    Target,
)

__all__ = [
    "Field",
    "Hub",
    "KeyField",
    "Link",
    "Model",
    "Satellite",
    "Source",
    "SourceTable",
    "Target",
    "bundled_model",
    "load_model",
    "parse_model",
    "shop_model",
]
