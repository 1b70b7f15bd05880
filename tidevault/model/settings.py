"""Validates model config keys so that a misspelt key is never silently ignored."""

from __future__ import annotations

from collections.abc import Mapping


def validate_settings(
    settings: object, label: str, required: str = "", optional: str = ""
) -> Mapping:
    """Validate and return `settings`. It must have all `required` keys and may add `optional` keys or `description`."""
    if not isinstance(settings, Mapping):
        raise ValueError(f"{label} must be given as settings, not as {settings!r}")
    allowed_keys = {*required.split(), *optional.split(), "description"}
    if unknown_keys := sorted(settings.keys() - allowed_keys):
        raise ValueError(
            f"{label} has the unknown settings {unknown_keys}; it can have {sorted(allowed_keys)}"
        )
    if missing_keys := sorted(set(required.split()) - settings.keys()):
        raise ValueError(f"{label} lacks the settings {missing_keys}")
    return settings
