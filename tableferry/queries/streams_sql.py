"""DuckDB reference SQL for the final results of the streaming queries."""

from __future__ import annotations

from tableferry.queries.duckdb_sql import (
    ENTRY_CHECKSUM,
    RAW_CHECKSUM,
    total,
    typed_columns,
    build_warehouse_ctes,
)
from tableferry.queries.ledger_sql import CHANGES_CTES, SIDES_CTES

_HIT_COLUMNS = (
    "hit_id bigint; hit_at timestamp; visitor string; url string; http_code smallint;"
    " bytes_sent bigint; agent string"
)

GOOD_PAGE_HITS = f"""{build_warehouse_ctes("web.page_hits")}
SELECT file_id, line_no, {typed_columns("strict", _HIT_COLUMNS)} FROM records WHERE NOT is_bad"""

DAILY_RAW_CHECKSUMS = f"""{build_warehouse_ctes()}
SELECT table_name, written_at::DATE AS written_on, count(*) AS line_count,
    count(*) FILTER (arrived_at - written_at > INTERVAL 24 HOURS) AS late_lines,
    {total(RAW_CHECKSUM)} AS hash_sum
FROM data_lines GROUP BY ALL"""

CHANGED_ENTRIES = f"""{CHANGES_CTES}
SELECT entry_id, change_id AS last_change_id, (change_kind != 'delete')::BIGINT AS target_rows,
    if(change_kind != 'delete', {ENTRY_CHECKSUM}, NULL) AS row_checksum
FROM latest"""

UNMATCHED_ROWS = f"""{SIDES_CTES}
SELECT entry_id, checksum AS row_checksum, count(*) FILTER (is_source) AS source_rows,
    count(*) FILTER (NOT is_source) AS copy_rows
FROM hashed GROUP BY ALL HAVING source_rows != copy_rows"""
