"""Validation of caller-supplied identifiers."""

from __future__ import annotations

import re

IDENTIFIER = re.compile(r"[A-Za-z0-9_]+")


def require_identifier(name: str) -> str:
    """Return ``name`` if it contains only letters, digits and underscores, making it safe in SQL and paths."""
    if not IDENTIFIER.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: use only letters, digits and underscores"
        )
    return name
