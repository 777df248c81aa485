"""Canonical text: the string representation of each value used to compute checksums."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)

from tableferry.errors import UnsupportedTableError
from tableferry.functions.sql import quote

FLOAT_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (ArrayType, MapType, StructType)

# Before Java 19, a cast can emit extra digits in scientific notation, such as
# 1.9999999999999998E23 for 2.0E23. Spark's bundled Jackson always emits the shortest form.
_SHORTEST_DIGITS = (
    "java_method('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {}, true)"
)


def canonical_text(value: str, data_type: DataType) -> str:
    """Return SQL that formats a scalar regardless of JVM or ANSI mode, preserving nulls."""
    if isinstance(data_type, FLOAT_TYPES):
        return (
            f"CASE WHEN {_uses_plain_notation(value)} THEN cast({value} AS string) "
            f"WHEN {value} IS NOT NULL THEN {_SHORTEST_DIGITS.format(value)} END"
        )
    if isinstance(data_type, DecimalType):
        # With ANSI mode off, a regular cast formats a small decimal as 1E-8.
        return f"try_cast({value} AS string)"
    return f"cast({value} AS string)"


def float_text(value: str) -> Column:
    """Return the ``canonical_text`` of a float or double without blocking predicate pushdown.

    Spark treats every Java method call as non-deterministic, so this uses NumPy for scientific
    notation instead. Only the few values that need it are passed to the UDF.
    """

    @F.arrow_udf("string")
    def format_scientific(numbers):
        formatted = [
            np.format_float_scientific(number, min_digits=1, exp_digits=1)
            .upper()
            .replace("+", "")
            for number in numbers.drop_null().to_numpy()
        ]
        nulls = pa.nulls(len(numbers), pa.string())
        return pc.replace_with_mask(
            nulls, numbers.is_valid(), pa.array(formatted, pa.string())
        )

    is_non_finite = f"isnan({value}) OR abs({value}) = double('Infinity')"
    udf_input = F.expr(
        f"if({_uses_plain_notation(value)} OR {is_non_finite}, NULL, {value})"
    )
    return F.coalesce(format_scientific(udf_input), F.expr(f"cast({value} AS string)"))


def supports_row_text(fields: Iterable[StructField]) -> bool:
    """Return whether every column is a scalar or an array of scalars."""
    types = (field.dataType for field in fields)
    element_types = (t.elementType if isinstance(t, ArrayType) else t for t in types)
    return not any(
        isinstance(element_type, NESTED_TYPES) for element_type in element_types
    )


def row_text(fields: Iterable[StructField]) -> str:
    """Return SQL that comma-joins a row's non-null values as canonical text, flattening arrays."""
    fields = list(fields)
    if not supports_row_text(fields):
        raise UnsupportedTableError(
            "rows with maps, structs or arrays of arrays have no text"
        )
    return f"concat_ws(',', {', '.join(_column_text(field) for field in fields)})"


def _uses_plain_notation(value: str) -> str:
    return f"abs({value}) < 1e7 AND (abs({value}) >= 1e-3 OR {value} = 0)"


def _column_text(field: StructField) -> str:
    if isinstance(field.dataType, ArrayType):
        item_text = canonical_text("item", field.dataType.elementType)
        return f"transform({quote(field.name)}, item -> {item_text})"
    return canonical_text(quote(field.name), field.dataType)
