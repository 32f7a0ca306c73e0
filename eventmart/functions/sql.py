"""Small helpers for writing Spark SQL expression text safely."""

from __future__ import annotations


def lit(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A backquoted Spark SQL identifier path (``a.b`` stays a path)."""
    return ".".join(f"`{part}`" for part in name.split("."))
