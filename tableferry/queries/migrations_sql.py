"""DuckDB reference SQL for the write, publish and migration queries."""

from __future__ import annotations

from tableferry.queries.duckdb_sql import (
    ENTRY_TYPES,
    checksum,
    entry_text,
    canonical_text,
    total,
    typed_columns,
    build_warehouse_ctes,
)
from tableferry.queries.ledger_sql import SORTED_ATTRS, TABLE_CHECKSUM, CHANGES_CTES
from tableferry.queries.warehouse_sql import REJOINED_TICKETS

_ENTRIES_WITH_NORMALIZED_BRANCH = (
    "(SELECT * REPLACE (nullif(branch, '') AS branch) FROM ledger_entries)"
)
_BRANCH_LAST_CHECKSUM = total(
    checksum(entry_text(sorted(ENTRY_TYPES, key=lambda name: name == "branch")))
)

LEDGER_MIGRATION = f"""
SELECT row_count AS source_rows, row_count AS target_rows, hash_sum AS source_checksum,
    hash_sum AS target_checksum, true AS matches
FROM ({TABLE_CHECKSUM})"""

MIGRATED_DEVICES = f"SELECT {SORTED_ATTRS} FROM device_profiles"

MIGRATION_BY_BRANCH = f"""
SELECT if(is_kept, 'migrated', 'rolled_back') AS status, row_count AS source_rows,
    row_count AS target_rows, source_checksum,
    (SELECT {_BRANCH_LAST_CHECKSUM} FROM {_ENTRIES_WITH_NORMALIZED_BRANCH}) AS target_checksum,
    is_kept AS table_exists, is_kept AS folder_exists, row_count AS source_rows_after
FROM (
    SELECT count(*) AS row_count, {_BRANCH_LAST_CHECKSUM} AS source_checksum,
        count(*) FILTER (branch = '') = 0 AS is_kept
    FROM ledger_entries
)"""

QUARANTINED_SHIPMENTS = rf"""{build_warehouse_ctes("ops.shipments")}, faults AS (
    SELECT file_id, line_no, 'invalid_value' AS reason, col_position AS field_no, field, col_name
    FROM cells WHERE is_invalid
    UNION ALL
    SELECT file_id, line_no, 'surplus_field', field_no, field, NULL FROM (
        SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no
        FROM data_lines
    ) WHERE field_no > width AND field NOT IN ('', '\N')
)
SELECT file_id, line_no, line_text, reason, field_no::INTEGER AS field_no, field AS field_text,
    col_name, (SELECT count(*) FROM records WHERE NOT is_bad) AS target_rows
FROM faults JOIN data_lines USING (file_id, line_no)
QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY reason DESC, field_no) = 1"""

_TICKETS = (
    f"(SELECT file_id, line_no, record_text AS line_text FROM ({REJOINED_TICKETS}))"
)
_TICKET_COLUMNS = "ticket_id bigint; opened_at timestamp; body string; priority int"
MIGRATED_TICKETS = f"""{build_warehouse_ctes("crm.tickets", lines=_TICKETS)}
SELECT {typed_columns("strict", _TICKET_COLUMNS)} FROM records WHERE NOT is_bad"""

MERGED_LEDGER = f"""{CHANGES_CTES}
FROM ledger_entries WHERE entry_id NOT IN (SELECT entry_id FROM latest) UNION ALL FROM added"""

_ENTRY_LINE = ", ".join(
    rf"coalesce({canonical_text(*c)}, '\N')" for c in ENTRY_TYPES.items()
)
_SERIALIZATION_ERRORS = ", ".join(
    rf"""CASE WHEN regexp_matches({name}, '[\r\n]') THEN ['{name}', 'line_break']
        WHEN contains({name}, '|') THEN ['{name}', 'delimiter']
        WHEN {name} = '\N' THEN ['{name}', 'null_marker'] END"""
    for name, data_type in ENTRY_TYPES.items()
    if data_type == "string"
)
RESTORED_LINES = f"""
SELECT entry_id, if(fault IS NULL, concat_ws('|', {_ENTRY_LINE}), NULL) AS line_text,
    fault[1] AS col_name, fault[2] AS reason
FROM (SELECT *, coalesce({_SERIALIZATION_ERRORS}) AS fault FROM ledger_entries)"""

PUBLISHED_ENTRIES = "SELECT entry_id, payee, amount, posted_at FROM ledger_entries"

PUBLISHED_INVOICE_COLUMNS = f"""{build_warehouse_ctes("fin.invoices")}
SELECT col_position, col_name, data_type, col_comment, is_partition, table_comment,
    false AS is_bucketed, (SELECT count(*) FROM data_lines) AS row_count
FROM catalog_columns JOIN catalog_tables USING (table_name) WHERE table_name = 'fin.invoices'"""
