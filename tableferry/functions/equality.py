"""SQL expressions for exact value comparison and order-independent hash aggregation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tableferry.functions.sql import literal, quote

_CHUNK_BITS = 16
_CHUNK_MASK = 2**_CHUNK_BITS - 1


def to_comparable(value: str, data_type: DataType) -> str:
    """Make ``value`` groupable and orderable by converting maps to entry arrays sorted by key."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        entries = to_comparable(f"map_entries({value})", _entries_type(data_type))
        return f"sort_array({entries})"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {to_comparable('item', data_type.elementType)})"
    fields = ", ".join(
        f"{literal(field.name)}, {to_comparable(f'{value}.{quote(field.name)}', field.dataType)}"
        for field in data_type
    )
    return f"if({value} IS NULL, NULL, named_struct({fields}))"


def row_fingerprint(fields: Iterable[StructField]) -> str:
    """Compute a 64-bit row hash that, unlike the checksum, depends on value and null positions."""
    hash_inputs = (_hash_inputs(quote(field.name), field.dataType) for field in fields)
    return f"xxhash64({', '.join(hash_inputs)})"


def has_multiple_values(value: str) -> str:
    """Build an aggregate that checks for multiple distinct values, counting null as a value."""
    return (
        f"(NOT min({value}) <=> max({value})"
        f" OR (bool_or({value} IS NULL) AND min({value}) IS NOT NULL))"
    )


def wrapping_sum(value: str, bits: int = 32) -> str:
    """Sum the low ``bits`` of ``value`` over a group with bigint wraparound; 0 for empty input.

    A plain sum overflows after about 8 billion checksums, which fails in ANSI mode. Summing
    16-bit chunks is safe for 10^14 rows and avoids per-row decimal arithmetic.
    """
    chunk_sums = []
    for shift in range(0, bits, _CHUNK_BITS):
        chunk = f"shiftright({value}, {shift}) & {_CHUNK_MASK}"
        chunk_sums.append(f"cast(sum({chunk}) AS decimal(19,0)) * {2**shift}BD")
    return wrap_to_int64(f"coalesce({' + '.join(chunk_sums)}, 0)")


def wrap_to_int64(total: str) -> str:
    """Convert an integral decimal to a signed 64-bit integer, wrapping on overflow."""
    return f"cast(pmod({total} + {2**63}BD, {2**64}BD) - {2**63}BD AS bigint)"


def _hash_inputs(value: str, data_type: DataType) -> str:
    """Build hash inputs with null flags and sizes, as Spark ignores nulls and array boundaries."""
    if isinstance(data_type, MapType):
        entry = _hash_inputs("item", _entries_type(data_type).elementType)
        hashes = f"transform(map_entries({value}), item -> xxhash64({entry}))"
        return f"coalesce(size({value}), -1), sort_array({hashes})"
    if isinstance(data_type, ArrayType):
        item = _hash_inputs("item", data_type.elementType)
        return (
            f"coalesce(size({value}), -1), transform({value}, item -> xxhash64({item}))"
        )
    if isinstance(data_type, StructType):
        field_inputs = (
            _hash_inputs(f"{value}.{quote(f.name)}", f.dataType) for f in data_type
        )
        return ", ".join([f"{value} IS NULL", *field_inputs])
    return f"{value} IS NULL, {value}"


def _entries_type(data_type: MapType) -> ArrayType:
    entry_type = (
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )
    return ArrayType(entry_type)


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)
