"""SQL expressions for splitting delimited lines into fields and parsing them as typed values.

A field is *missing* if it is empty, the null marker, or absent from a short line. Any other
field is *present*, and a present field is *valid* if its entire text parses as its column's type.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tableferry.errors import UnsupportedTableError
from tableferry.functions.sql import let, literal
from tableferry.functions.text import FLOAT_TYPES

NULL_MARKER = "\\N"

INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)
STRING_TYPES = (StringType, VarcharType, CharType)
VERBATIM_TYPES = (*STRING_TYPES, BinaryType)
TIME_TYPES = (TimestampType, TimestampNTZType)

# Accepted text formats for each type. Spark's casts alone would also accept ' 4', 'yes' and
# '2024-1', so they are only relied on to validate ranges and calendar dates.
_DECIMAL = r"[+-]?\d++(?:\.\d++)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = (
    (INTEGER_TYPES, r"[+-]?\d++"),
    (
        FLOAT_TYPES,
        r" *+[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?[fFdD]?|NaN|Infinity) *+",
    ),
    (DecimalType, _DECIMAL),
    (BooleanType, r"(?i:true|false)"),
    (DateType, _DATE),
    (TIME_TYPES, _DATE + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"),
)


def delimiter_pattern(delimiter: str, is_pattern: bool = False) -> str:
    """Return the Java regular expression used to split lines.

    A literal delimiter is escaped with backslashes rather than ``\\Q``, so Java can still use its
    single-character fast path instead of compiling a pattern for each line.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    return (
        delimiter
        if is_pattern
        else re.sub(r"[\\.$|()\[\]{}^?*+]", r"\\\g<0>", delimiter)
    )


def split(line: str, delimiter: str, is_pattern: bool = False) -> str:
    """Split a line with n delimiters into n + 1 fields, without quote handling or trimming."""
    return f"split({line}, {literal(delimiter_pattern(delimiter, is_pattern))}, -1)"


def is_present(field: str) -> str:
    """Check whether a field has a value. Evaluates to null for an absent field."""
    return f"({field} != '' AND {field} != {literal(NULL_MARKER)})"


def missing_as_null(fields: str) -> str:
    """Replace missing fields with null, preserving their positions."""
    return f"transform({fields}, field -> if({is_present('field')}, field, NULL))"


def present_fields(fields: str) -> str:
    """Remove missing fields from the array."""
    return f"array_remove(array_remove({fields}, ''), {literal(NULL_MARKER)})"


def extra_fields(fields: str, column_count: int | str) -> str:
    """Return the fields beyond the table's column count."""
    return f"slice({fields}, {column_count} + 1, size({fields}))"


def raw_text(fields: str) -> str:
    """Join an untyped line's present fields with commas, regardless of the original delimiter."""
    return f"concat_ws(',', {present_fields(fields)})"


def is_parsed(data_type: DataType) -> bool:
    """Return whether the type is a scalar that only accepts specific text formats."""
    return _get_type_pattern(data_type) is not None


def is_scalar(data_type: DataType) -> bool:
    """Return whether ``parse`` can read the type from a single field."""
    return isinstance(data_type, VERBATIM_TYPES) or is_parsed(data_type)


def with_times_as(data_type: DataType, time_type: DataType) -> DataType:
    """Recursively replace every timestamp type in ``data_type`` with ``time_type``."""
    convert = partial(with_times_as, time_type=time_type)
    if isinstance(data_type, ArrayType):
        return ArrayType(convert(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(convert(data_type.keyType), convert(data_type.valueType))
    if isinstance(data_type, StructType):
        fields = [
            StructField(f.name, convert(f.dataType), True, f.metadata)
            for f in data_type
        ]
        return StructType(fields)
    return time_type if isinstance(data_type, TIME_TYPES) else data_type


def parse(field: str, data_type: DataType) -> str:
    """Parse a field as a scalar type, yielding null if it is missing or invalid.

    For time zone-aware timestamps, a time that does not exist in the session time zone (such as
    one in a DST gap) is treated as invalid rather than shifted.
    """
    if not is_scalar(data_type):
        raise UnsupportedTableError(
            f"a field cannot be read as {data_type.simpleString()}"
        )
    if isinstance(data_type, VERBATIM_TYPES):
        return f"if({is_present(field)}, {_parse_verbatim(field, data_type)}, NULL)"
    value = f"try_cast({field} AS {data_type.simpleString()})"
    if isinstance(data_type, TimestampType):
        preserves_local_time = (
            f"cast({value} AS timestamp_ntz) = try_cast({field} AS timestamp_ntz)"
        )
        value = f"if({preserves_local_time}, {value}, NULL)"
    return f"if({_matches(field, _get_type_pattern(data_type))}, {value}, NULL)"


def parse_leniently(
    field: str,
    data_type: DataType,
    separators: Sequence[str] = (),
    null_marker: str = NULL_MARKER,
) -> str:
    """Parse a field with the same semantics as reading a text table through the catalog.

    Unlike ``parse``, this truncates fractional values in integer columns and preserves empty
    strings. Nested values are split on ``separators``, outermost first.
    """
    if not isinstance(data_type, INTEGER_TYPES):
        return _parse_value_leniently(field, data_type, separators, null_marker)
    is_number = f"{field} != {literal(null_marker)} AND {_matches(field, _DECIMAL)}"
    integer_part = (
        f"try_cast(substring_index({field}, '.', 1) AS {data_type.simpleString()})"
    )
    return f"if({is_number}, {integer_part}, NULL)"


def has_fraction(field: str) -> str:
    """Check for a nonzero fractional part, which ``parse_leniently`` truncates for integers."""
    return f"(contains({field}, '.') AND rtrim('0', substring_index({field}, '.', -1)) != '')"


def count_lost_values(
    text: str,
    value: str,
    data_type: DataType,
    separators: Sequence[str],
    null_marker: str,
) -> str:
    """Count values present in ``text`` but null or absent in its leniently parsed ``value``."""

    def count_lost_in_part(part: str, part_type: DataType, depth: int = 1) -> str:
        parsed = _parse_value_leniently(
            part, part_type, separators[depth:], null_marker
        )
        return count_lost_values(
            part, parsed, part_type, separators[depth:], null_marker
        )

    def sum_over_items(item_expr: str) -> str:
        return f"aggregate({_split_items(text, separators[0])}, 0, (lost, item) -> lost + {item_expr})"

    if isinstance(data_type, VERBATIM_TYPES):
        return "0"
    if isinstance(data_type, ArrayType):
        lost_count = sum_over_items(count_lost_in_part("item", data_type.elementType))
    elif isinstance(data_type, MapType):
        entry_value = (
            f"get(split(item, {literal(delimiter_pattern(separators[1]))}, 2), 1)"
        )
        lost_count = f"{sum_over_items('1 + ' + count_lost_in_part(entry_value, data_type.valueType, 2))} - size({value})"
    elif isinstance(data_type, StructType):
        fields = split(text, separators[0])
        counts = [
            count_lost_in_part(f"get({fields}, {i})", f.dataType)
            for i, f in enumerate(data_type)
        ]
        extra_values = present_fields(extra_fields(fields, len(counts)))
        lost_count = " + ".join([*counts, f"size({extra_values})"])
    else:
        lost_count = f"int({value} IS NULL)"
    return f"if({text} != '' AND {text} != {literal(null_marker)}, {lost_count}, 0)"


def _parse_value_leniently(
    text: str, data_type: DataType, separators: Sequence[str], null_marker: str
) -> str:
    if isinstance(data_type, ArrayType):
        item = _parse_value_leniently(
            "item", data_type.elementType, separators[1:], null_marker
        )
        value = f"transform({_split_items(text, separators[0])}, item -> {item})"
    elif isinstance(data_type, MapType):
        value = _parse_map_leniently(text, data_type, separators, null_marker)
    elif isinstance(data_type, StructType):
        value = _parse_struct_leniently(text, data_type, separators, null_marker)
    elif isinstance(data_type, STRING_TYPES):
        value = _parse_verbatim(text, data_type)
    else:
        value = parse(text, data_type)
    return f"if({text} != {literal(null_marker)}, {value}, NULL)"


def _parse_map_leniently(
    text: str, data_type: MapType, separators: Sequence[str], null_marker: str
) -> str:
    """Parse a map, keeping the first entry per key and dropping null or unparseable keys."""
    split_entry = f"split(item, {literal(delimiter_pattern(separators[1]))}, 2)"
    key = _parse_value_leniently(
        "get(pair, 0)", data_type.keyType, separators[2:], null_marker
    )
    value = _parse_value_leniently(
        "get(entry.pair, 1)", data_type.valueType, separators[2:], null_marker
    )
    pairs = f"transform({_split_items(text, separators[0])}, item -> {split_entry})"
    sorted_entries = f"sort_array(transform({pairs}, (pair, place) -> struct({key} AS key, place, pair)))"
    is_first = "entry.key IS NOT NULL AND NOT entry.key <=> get(sorted, place - 1).key"
    unique_entries = let(
        "sorted", sorted_entries, f"filter(sorted, (entry, place) -> {is_first})"
    )
    return f"map_from_entries(transform({unique_entries}, entry -> struct(entry.key, {value})))"


def _parse_struct_leniently(
    text: str, data_type: StructType, separators: Sequence[str], null_marker: str
) -> str:
    field_exprs = []
    for index, field in enumerate(data_type):
        value = _parse_value_leniently(
            f"get(members, {index})", field.dataType, separators[1:], null_marker
        )
        field_exprs.append(f"{literal(field.name)}, {value}")
    return let(
        "members", split(text, separators[0]), f"named_struct({', '.join(field_exprs)})"
    )


def _split_items(field: str, separator: str) -> str:
    return f"if({field} = '', array(), {split(field, separator)})"


def _parse_verbatim(field: str, data_type: DataType) -> str:
    if isinstance(data_type, BinaryType):
        return f"cast({field} AS binary)"
    if isinstance(data_type, CharType):
        # Match catalog reads, which always pad CHAR columns.
        return f"rpad({field}, greatest(length({field}), {data_type.length}))"
    return field


def _get_type_pattern(data_type: DataType) -> str | None:
    return next(
        (pattern for types, pattern in _TYPE_PATTERNS if isinstance(data_type, types)),
        None,
    )


def _matches(field: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"{field} RLIKE {literal(anchored_pattern)}"
