"""DuckDB reference SQL for the expected results of the ledger and device queries."""

from __future__ import annotations

from itertools import combinations

from tableferry.queries.duckdb_sql import (
    ENTRY_CHECKSUM,
    ENTRY_COLUMNS,
    ENTRY_TYPES,
    checksum,
    entry_text,
    canonical_text,
    total,
)

_NON_KEY_COLUMNS = list(ENTRY_TYPES)[1:]
_COUNTS = "count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS copy_rows"
_CHECKSUMS = f"""{total("checksum", "is_source")} AS source_checksum,
    {total("checksum", "NOT is_source")} AS copy_checksum"""

SIDES_CTES = f"""
WITH sides AS (
    SELECT *, true AS is_source FROM ledger_entries
    UNION ALL SELECT *, false FROM ledger_copy
), hashed AS (
    SELECT *, {ENTRY_CHECKSUM} AS checksum FROM sides
), tally AS (
    SELECT {ENTRY_COLUMNS}, {_COUNTS} FROM sides GROUP BY ALL
)"""

CHANGES_CTES = f"""
WITH latest AS (
    SELECT * FROM ledger_changes
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY change_id DESC) = 1
), added AS (
    SELECT {ENTRY_COLUMNS} FROM latest WHERE change_kind != 'delete'
)"""

CANONICAL_ROWS = f"SELECT entry_id, {entry_text()} AS row_text FROM ledger_entries"

ROW_CHECKSUMS = f"SELECT *, {ENTRY_CHECKSUM} AS checksum FROM ledger_entries"

TABLE_CHECKSUM = f"""
SELECT count(*) AS row_count, {total(ENTRY_CHECKSUM)} AS hash_sum FROM ledger_entries"""

_GRAIN_EXPR = (
    "['month', 'year', '', 'table'][grouping(book_year, book_month) + 1] AS grain"
)

CHECKSUM_MANIFEST = f"""
SELECT {_GRAIN_EXPR}, book_year, book_month, count(*) AS row_count, {total("checksum")} AS checksum
FROM ({ROW_CHECKSUMS}) GROUP BY ROLLUP (book_year, book_month)"""

MANIFEST_VERDICTS = f"""{SIDES_CTES}
SELECT {_GRAIN_EXPR}, book_year, book_month, {_COUNTS}, {_CHECKSUMS},
    source_rows = copy_rows AND source_checksum = copy_checksum AS matches
FROM hashed GROUP BY ROLLUP (book_year, book_month)"""

CHECKSUM_AFTER_CHANGES = f"""{CHANGES_CTES}, marked AS (
    SELECT *, if(entry_id IN (SELECT entry_id FROM latest), 'removed', 'kept') AS fate
    FROM ledger_entries
    UNION ALL SELECT *, 'added' FROM added
)
SELECT book_year, book_month,
    count(*) FILTER (fate != 'added') AS rows_before,
    {total("checksum", "fate != 'added'")} AS checksum_before,
    count(*) FILTER (fate = 'removed') AS rows_removed,
    count(*) FILTER (fate = 'added') AS rows_added,
    count(*) FILTER (fate != 'removed') AS rows_after,
    {total("checksum", "fate != 'removed'")} AS checksum_after
FROM (SELECT *, {ENTRY_CHECKSUM} AS checksum FROM marked) GROUP BY ALL"""

CHECKSUM_VERDICT = f"""{SIDES_CTES}
SELECT {_COUNTS}, {_CHECKSUMS}, source_checksum = copy_checksum AS matches FROM hashed"""

STRICT_VERDICT = """
SELECT *, same_schema AND missing_rows + extra_rows = 0 AS matches FROM (
    SELECT
        (SELECT list((column_name, column_type)) FROM (DESCRIBE ledger_entries))
            = (SELECT list((column_name, column_type)) FROM (DESCRIBE ledger_copy)) AS same_schema,
        (SELECT count(*) FROM ledger_entries) AS source_rows,
        (SELECT count(*) FROM ledger_copy) AS copy_rows,
        (SELECT count(*) FROM (FROM ledger_entries EXCEPT ALL FROM ledger_copy)) AS missing_rows,
        (SELECT count(*) FROM (FROM ledger_copy EXCEPT ALL FROM ledger_entries)) AS extra_rows
)"""

PARTITION_VERDICTS = f"""{SIDES_CTES}
SELECT book_year, book_month, {_COUNTS}, {_CHECKSUMS},
    source_checksum = copy_checksum AS checksums_match, bool_and(balance = 0) AS rows_match
FROM (
    SELECT *, sum(if(is_source, 1, -1)) OVER (PARTITION BY {ENTRY_COLUMNS}) AS balance FROM hashed
) GROUP BY book_year, book_month"""

_CELL_TEXTS = " UNION ALL ".join(
    f"""SELECT book_year, book_month, is_source, '{name}' AS col_name,
        {canonical_text(name, data_type)} AS cell FROM sides"""
    for name, data_type in list(ENTRY_TYPES.items())[:-2]
)
COLUMN_VERDICTS = f"""{SIDES_CTES}
SELECT book_year, book_month, col_name,
    count(cell) FILTER (is_source) AS source_values,
    count(cell) FILTER (NOT is_source) AS copy_values,
    {_CHECKSUMS}, source_values = copy_values AND source_checksum = copy_checksum AS matches
FROM (SELECT *, {checksum("cell")} AS checksum FROM ({_CELL_TEXTS}))
GROUP BY book_year, book_month, col_name"""

MISMATCH_RANGES = f"""{SIDES_CTES}, differing AS (
    SELECT bits, entry_id >> bits AS range_no, {_COUNTS}, {_CHECKSUMS}
    FROM (SELECT *, unnest([36, 28, 20, 12, 4]) AS bits FROM hashed)
    GROUP BY 1, 2 HAVING source_rows != copy_rows OR source_checksum != copy_checksum
)
SELECT 1::BIGINT << bits AS range_width, * EXCLUDE (bits) FROM differing AS inside
WHERE (36 - bits) // 8 = (
    SELECT count(*) FROM differing AS around
    WHERE around.bits > inside.bits
        AND around.range_no = inside.range_no >> (around.bits - inside.bits)
)"""

KEY_VERDICTS = f"""{SIDES_CTES}
SELECT entry_id,
    CASE
        WHEN sum(copy_rows) = 0 THEN 'missing'
        WHEN sum(source_rows) = 0 THEN 'extra'
        WHEN min(least(source_rows, copy_rows)) = 0 THEN 'changed'
        WHEN max(abs(source_rows - copy_rows)) > 0 THEN 'miscounted'
    END AS status,
    {total("source_rows")} AS source_rows, {total("copy_rows")} AS copy_rows
FROM tally GROUP BY entry_id"""

DIFFERING_KEYS = f"SELECT * FROM ({KEY_VERDICTS}) WHERE status IS NOT NULL"

DIFFERING_ROWS = f"{SIDES_CTES} SELECT * FROM tally WHERE source_rows != copy_rows"

MISSING_ROWS = "FROM ledger_entries EXCEPT FROM ledger_copy"

_CHANGED_CELLS = " UNION ALL ".join(
    f"""SELECT entry_id, '{name}' AS col_name,
        {canonical_text(f"was.{name}", ENTRY_TYPES[name])} AS source_text,
        {canonical_text(f"now.{name}", ENTRY_TYPES[name])} AS copy_text
    FROM was JOIN now USING (entry_id) WHERE was.{name} IS DISTINCT FROM now.{name}"""
    for name in _NON_KEY_COLUMNS
)
_UNIQUE_ID_FILTER = "QUALIFY count(*) OVER (PARTITION BY entry_id) = 1"
DIFFERING_CELLS = f"""
WITH was AS (FROM (SELECT DISTINCT * FROM ledger_entries) {_UNIQUE_ID_FILTER}),
    now AS (FROM (SELECT DISTINCT * FROM ledger_copy) {_UNIQUE_ID_FILTER})
{_CHANGED_CELLS}"""

_EQUALITY_CONDITIONS = {
    name: f"was.{name} IS NOT DISTINCT FROM now.{name}" for name in _NON_KEY_COLUMNS
}
_TOLERANCE_CONDITIONS = {
    "fx_rate": "abs(was.fx_rate - now.fx_rate) <= 1e-4",
    "risk": "abs(was.risk::DOUBLE - now.risk::DOUBLE) <= 1e-4",
    "posted_at": "abs(epoch_us(was.posted_at) - epoch_us(now.posted_at)) < 1000",
}
_MATCH_CONDITIONS = (
    f"({_EQUALITY_CONDITIONS[name]} OR coalesce({_TOLERANCE_CONDITIONS.get(name, 'NULL')}, false))"
    for name in _EQUALITY_CONDITIONS
)
TOLERANT_VERDICTS = f"""
WITH was AS (FROM ledger_entries {_UNIQUE_ID_FILTER}), now AS (FROM ledger_copy {_UNIQUE_ID_FILTER})
SELECT was.book_year, was.book_month, count(*) AS compared_pairs,
    count(*) FILTER ({" AND ".join(_EQUALITY_CONDITIONS.values())}) AS identical_pairs,
    count(*) FILTER ({" AND ".join(_MATCH_CONDITIONS)}) - identical_pairs AS close_pairs,
    compared_pairs - identical_pairs - close_pairs AS different_pairs
FROM was JOIN now USING (entry_id) GROUP BY 1, 2"""

CHECKSUM_FALSE_MATCHES = f"""{SIDES_CTES}, forms AS (
    SELECT {ENTRY_COLUMNS}, row_text, {_COUNTS}
    FROM (SELECT *, {entry_text()} AS row_text FROM sides) GROUP BY ALL
)
SELECT entry_id, row_text, {total("source_rows")} AS row_count,
    {total("source_rows - least(source_rows, copy_rows)")} AS moved_rows
FROM forms GROUP BY 1, 2 HAVING row_count = sum(copy_rows) AND moved_rows > 0"""

_DEVICE_CHANGES = ", ".join(
    f"if(bool_or(was.{name} IS DISTINCT FROM now.{name}), '{name}', NULL)"
    for name in ("model_name", "tags", "attrs", "place", "checks", "fingerprint")
)
SORTED_ATTRS = "* REPLACE (list_sort(map_entries(attrs)) AS attrs)"
DIFFERING_DEVICES = f"""
WITH compared AS (
    SELECT device_id, count(was.device_id) AS found, count(now.device_id) AS copy_rows,
        concat_ws(',', {_DEVICE_CHANGES}) AS changes
    FROM (SELECT {SORTED_ATTRS} FROM device_profiles) AS was
    FULL JOIN (SELECT {SORTED_ATTRS} FROM device_copy) AS now USING (device_id)
    GROUP BY 1
)
SELECT device_id,
    CASE WHEN found = 0 THEN 'extra' WHEN copy_rows = 0 THEN 'missing'
        WHEN changes != '' THEN 'changed' WHEN copy_rows > 1 THEN 'repeated' END AS status,
    copy_rows, if(status = 'changed', changes, NULL) AS changed_columns
FROM compared WHERE status IS NOT NULL"""

COLUMN_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, '{name}' AS col_name, null_count, empty_count, distinct_count,
        {canonical_text("low", data_type)} AS min_text, {canonical_text("high", data_type)} AS max_text
    FROM (
        SELECT count(*) - count({name}) AS null_count,
            count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
            count(DISTINCT {name}) AS distinct_count, min({name}) AS low, max({name}) AS high
        FROM {table}
    )"""
    for side, table in (("source", "ledger_entries"), ("copy", "ledger_copy"))
    for name, data_type in ENTRY_TYPES.items()
)

_CONFLICTS = ", ".join(
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in _NON_KEY_COLUMNS
)
DUPLICATE_KEYS = f"""
SELECT entry_id, count(*) AS row_count, count(DISTINCT ({ENTRY_COLUMNS})) AS distinct_rows,
    nullif(concat_ws(',', {_CONFLICTS}), '') AS conflicting_columns
FROM ledger_entries GROUP BY entry_id HAVING count(*) > 1"""

_ROW_KEY_CANDIDATES = (
    "entry_id",
    "account_id",
    "branch",
    "terminal",
    "amount",
    "posted_at",
)
_UNIQUENESS_CHECKS = " UNION ALL ".join(
    f"""SELECT {list(key_columns)} AS names WHERE NOT EXISTS (
        SELECT 1 FROM distinct_entries GROUP BY {", ".join(key_columns)} HAVING count(*) > 1)"""
    for key_size in range(1, len(_ROW_KEY_CANDIDATES) + 1)
    for key_columns in combinations(_ROW_KEY_CANDIDATES, key_size)
)
ROW_KEYS = f"""
WITH distinct_entries AS MATERIALIZED (SELECT DISTINCT * FROM ledger_entries),
    row_keys AS MATERIALIZED ({_UNIQUENESS_CHECKS})
SELECT array_to_string(names, ',') AS key_columns, len(names)::INTEGER AS key_size,
    (SELECT count(*) FROM distinct_entries) AS distinct_rows
FROM row_keys WHERE NOT EXISTS (
    FROM row_keys AS smaller
    WHERE len(smaller.names) < len(row_keys.names) AND list_has_all(row_keys.names, smaller.names)
)"""

_PARTITION_CANDIDATES = (
    "book_year,book_month",
    "value_date",
    "branch",
    "channel",
    "account_id",
)
PARTITION_KEY_REPORT = " UNION ALL ".join(
    f"""SELECT '{",".join(keys)}' AS candidate, count(*) AS partition_count,
        min(size) AS smallest_rows, quantile_disc(size, 0.5) AS median_rows,
        max(size) AS largest_rows, {total("null_rows")} AS null_rows,
        {total("empty_rows")} AS empty_rows
    FROM (
        SELECT count(*) AS size,
            count(*) FILTER ({" OR ".join(f"{key} IS NULL" for key in keys)}) AS null_rows,
            count(*) FILTER (0 IN ({", ".join(f"len({key}::VARCHAR)" for key in keys)})) empty_rows
        FROM ledger_entries GROUP BY {", ".join(f"concat({key})" for key in keys)}
    )""" for keys in (candidate.split(",") for candidate in _PARTITION_CANDIDATES)
)
