"""Helpers for safely rendering identifiers, literals and types as Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# A dollar sign is escaped too, because Spark substitutes ${name} even inside quotes.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def quote(*name_parts: str) -> str:
    """Quote and escape each part of an identifier such as ``database.table``."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(name) for name in names]


def literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or ``NULL`` for ``None``."""
    if text is None:
        return "NULL"
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def type_name(data_type: DataType) -> str:
    """Render a type as DDL. Unlike ``simpleString``, this quotes struct field names."""
    if isinstance(data_type, ArrayType):
        return f"array<{type_name(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_name(data_type.keyType)},{type_name(data_type.valueType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{quote(field.name)}:{type_name(field.dataType)}" for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    return data_type.simpleString()


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pushdown_barrier(value: str) -> str:
    """Block predicate pushdown so that downstream filters do not recompute ``value``.

    Spark inlines an expression into each filter on it, but cannot push a filter below an explode.
    """
    return f"explode(array({value}))"


def names_where(conditions: dict[str, str]) -> str:
    """Comma-join the names whose condition is true, in input order. Yields null if none match."""
    names = [
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    ]
    return f"nullif(concat_ws(',', {', '.join(names) or 'NULL'}), '')"


def zero_if_null(*names: str) -> list[str]:
    """Coalesce count columns to 0 for the unmatched rows of an outer join."""
    return [f"coalesce({name}, 0) AS {name}" for name in names]
