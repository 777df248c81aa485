"""DuckDB SQL fragments used to compute expected query results.

They share no code with the Spark expressions they validate. Input tables are exposed as views
with the same names.
"""

from __future__ import annotations

from collections.abc import Iterable

ENTRY_TYPES = {
    "entry_id": "bigint",
    "account_id": "bigint",
    "branch": "string",
    "channel": "tinyint",
    "terminal": "smallint",
    "quantity": "int",
    "amount": "decimal(14,2)",
    "fx_rate": "double",
    "risk": "float",
    "settled": "boolean",
    "value_date": "date",
    "posted_at": "timestamp",
    "payee": "string",
    "memo": "string",
    "book_year": "int",
    "book_month": "string",
}
ENTRY_COLUMNS = ", ".join(ENTRY_TYPES)


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def _murmur3_mix_k1(word: str) -> str:
    # Emulate a 32-bit rotation: multiply by 2^32 + 1 to concatenate two copies, then shift.
    rotated = f"((({word}) * {0xCC9E2D51} % {2**32} * {2**32 + 1}) >> 17) % {2**32}"
    return f"({rotated} * {0x1B873593} % {2**32})"


def checksum(text: str) -> str:
    """Return SQL for the 31-bit checksum of a string expression."""
    code_units = f"""flatten(list_transform(
        list_transform(regexp_extract_all({text}, '(?s).'), lambda ch: unicode(ch)::HUGEINT),
        lambda cp: if(cp < 65536, [cp], [55232 + cp // 1024, 56320 + cp % 1024])))"""
    mixed_word = _murmur3_mix_k1("units[2 * n + 1] * 65536 + units[2 * n + 2]")
    mix_step = f"((((xor(acc, word) * {2**32 + 1}) >> 19) % {2**32}) * 5 + {0xE6546B64}) % {2**32}"
    words = f"list_transform(range(len(units) // 2), lambda n: {mixed_word})"
    state = f"list_reduce({words}, lambda acc, word: {mix_step}, {0xF7CA7FD2}::HUGEINT)"
    tail = f"if(len(units) % 2 = 1, {_murmur3_mix_k1('units[-1]')}, 0)"
    hash_expr = _let("units", code_units, f"xor(xor({state}, {tail}), len(units))")
    hash_expr = _let("h", hash_expr, f"xor(h, h >> 16) * {0x85EBCA6B} % {2**32}")
    hash_expr = _let("h", hash_expr, f"xor(h, h >> 13) * {0xC2B2AE35} % {2**32}")
    return (
        _let("h", hash_expr, f"least(xor(h, h >> 16), {2**32 - 1} - xor(h, h >> 16))")
        + "::INTEGER"
    )


def total(value: str, where: str = "true") -> str:
    """Return SQL for a sum that defaults to 0 when no rows match."""
    return f"coalesce(sum({value}) FILTER ({where}), 0)::BIGINT"


def canonical_text(value: str, data_type: str) -> str:
    """Return SQL that formats a value of the given type as its canonical string."""
    if data_type not in ("float", "double"):
        return f"({value})::VARCHAR"
    candidates = "list_transform(range(1, 17), lambda p: printf('%.' || p || 'E', x))"
    shortest = f"list_filter({candidates}, lambda s: try_cast(s AS {data_type}) = x)[1]"
    text = rf"""CASE
        WHEN isnan(x) THEN 'NaN'
        WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
        WHEN x = 0 OR abs(x) >= 1e-3 AND abs(x) < 1e7 THEN
            coalesce({shortest}::DOUBLE, x)::VARCHAR
        ELSE regexp_replace({shortest}, 'E\+?(-?)0*', 'E\1')
    END"""
    return _let("x", value, text)


def entry_text(columns: Iterable[str] = ENTRY_TYPES) -> str:
    """Return SQL for a ledger row's canonical string, using ``columns`` in the given order."""
    return f"concat_ws(',', {', '.join(canonical_text(c, ENTRY_TYPES[c]) for c in columns)})"


ENTRY_CHECKSUM = checksum(entry_text())

_IS_INTEGER = r"regexp_full_match(field, '[+-]?\d+')"
_IS_FLOAT = r"regexp_full_match(field, ' *[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?) *')"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def _integer_text(digits: str) -> str:
    int_types = ("tinyint", "smallint", "int", "bigint")
    branches = (
        f"WHEN '{t}' THEN try_cast({digits} AS {t})::VARCHAR" for t in int_types
    )
    return f"CASE data_type {' '.join(branches)} END"


def _float_text(data_type: str) -> str:
    number = "regexp_replace(trim(field, ' '), '^[+]|[fFdD]$', '', 'g')"
    overflow = f"if(contains(left({number}, 1), '-'), '-inf', 'inf')::{data_type}"
    return canonical_text(
        f"coalesce(try_cast({number} AS {data_type}), {overflow})", data_type
    )


# Canonical string for ``field`` parsed as ``data_type``; null if missing or invalid.
FIELD_VALUE = rf"""CASE
    WHEN field IN ('', '\N') THEN NULL
    WHEN data_type IN ('string', 'binary') OR data_type LIKE 'varchar%' THEN field
    WHEN data_type LIKE '%int' AND {_IS_INTEGER} THEN {_integer_text("field")}
    WHEN data_type = 'float' AND {_IS_FLOAT} THEN {_float_text("float")}
    WHEN data_type = 'double' AND {_IS_FLOAT} THEN {_float_text("double")}
    WHEN data_type = 'decimal(10,2)' AND regexp_full_match(field, '[+-]?\d+(\.\d+)?')
        THEN try_cast(round(try_cast(regexp_extract(field, '^[^.]*(\.\d{{1,3}})?')
            AS DECIMAL(38,3)), 2) AS DECIMAL(10,2))::VARCHAR
    WHEN data_type = 'boolean' AND lower(field) IN ('true', 'false') THEN lower(field)
    WHEN field LIKE '0000%' THEN NULL
    WHEN data_type = 'date' AND regexp_full_match(field, '{_DATE_PATTERN}')
        THEN try_cast(field AS DATE)::VARCHAR
    WHEN data_type = 'timestamp' AND regexp_full_match(field, '{_DATE_PATTERN} {_TIME_PATTERN}')
        THEN try_cast(field AS TIMESTAMP)::VARCHAR
END"""

RAW_CHECKSUM = checksum(
    r"coalesce(array_to_string(list_filter(fields, lambda f: f NOT IN ('', '\N')), ','), '')"
)


def build_warehouse_ctes(
    *tables: str,
    split_expr: str = "string_split(line_text, field_delim)",
    lines: str = "raw_lines",
) -> str:
    """Build a ``WITH`` clause with CTEs for the data files, lines, cells and rows of text tables.

    ``cells`` holds each stored field's ``strict`` and ``lenient`` value as a canonical string.
    ``records`` collects both into lists per line and flags malformed lines with ``is_bad``.
    """
    table_filter = (
        f"table_name IN ({', '.join(map(repr, tables))})" if tables else "true"
    )
    return rf"""
    WITH stored AS (
        SELECT *, data_type NOT LIKE '%<%' AS is_scalar,
            data_type = 'string' OR data_type LIKE 'varchar%' AS is_text
        FROM catalog_columns WHERE NOT is_partition
    ), text_tables AS (
        SELECT table_name, field_delim, count(*) FILTER (NOT is_partition)::INTEGER AS width,
            count(*)::INTEGER AS column_count,
            NOT bool_or(is_partition OR data_type LIKE '%<%') AS is_flat,
            string_agg(col_name, ',' ORDER BY col_position) FILTER (is_partition) AS partition_keys
        FROM catalog_tables JOIN catalog_columns USING (table_name)
        WHERE {table_filter} GROUP BY ALL
    ), data_files AS (
        SELECT * FROM raw_files JOIN text_tables USING (table_name)
        WHERE regexp_full_match(file_name,
            coalesce(replace(partition_keys || ',', ',', '=[^/]*/'), '') || '[^/_.][^/]*\.lzo')
    ), data_lines AS (
        SELECT *, {split_expr} AS fields FROM {lines} JOIN data_files USING (file_id)
    ), cells AS (
        SELECT *, coalesce(field NOT IN ('', '\N'), false) AS is_present, {FIELD_VALUE} AS strict,
            is_present AND is_scalar AND strict IS NULL AS is_invalid,
            CASE
                WHEN is_text AND field = '' THEN ''
                WHEN data_type LIKE '%int' AND regexp_full_match(field, '[+-]?\d+\.\d+')
                    THEN {_integer_text("split_part(field, '.', 1)")}
                ELSE strict
            END AS lenient
        FROM (
            SELECT file_id, line_no, stored.*, fields[col_position] AS field
            FROM data_lines JOIN stored USING (table_name)
        )
    ), records AS (
        SELECT *, len(list_filter(fields[width + 1:], lambda f: f NOT IN ('', '\N'))) AS surplus,
            has_invalid OR surplus > 0 AS is_bad
        FROM data_lines JOIN (
            SELECT file_id, line_no, bool_or(is_invalid) AS has_invalid,
                list(strict ORDER BY col_position) AS strict,
                list(lenient ORDER BY col_position) AS lenient
            FROM cells GROUP BY ALL
        ) USING (file_id, line_no)
    )"""


def record_checksum(values: str) -> str:
    """Return SQL for the checksum of a row given as a list of canonical strings."""
    return checksum(f"coalesce(list_aggregate({values}, 'string_agg', ','), '')")


def typed_columns(values: str, schema: str) -> str:
    """Return SQL that casts a list of canonical strings to a 'name type; name type' schema."""
    select_exprs = []
    for position, column in enumerate(schema.split("; "), start=1):
        name, data_type = column.split()
        text = f"({values})[{position}]"
        value = f"encode({text})" if data_type == "binary" else f"{text}::{data_type}"
        select_exprs.append(f"{value} AS {name}")
    return ", ".join(select_exprs)
