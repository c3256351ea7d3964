"""Quoting and template helpers for cases where Spark SQL does not support bound parameters."""

from string import Formatter


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_placeholders(template: str) -> list[str]:
    """Return the sorted, distinct ``{placeholder}`` names in a query template."""
    return sorted({name for _, name, _, _ in Formatter().parse(template) if name})
