"""DuckDB reference SQL for the text warehouse queries."""

from __future__ import annotations

from tableferry.queries.duckdb_sql import (
    FIELD_VALUE,
    RAW_CHECKSUM,
    total,
    typed_columns,
    build_warehouse_ctes,
)

SHIPMENT_COLUMNS = (
    "shipment_id bigint; depot_no int; recipient string; weight_kg float; freight double;"
    " note string"
)

_ALL_TABLES_CTES = build_warehouse_ctes()

SPLIT_FIELDS = f"""{_ALL_TABLES_CTES}
SELECT file_id, line_no, table_name, kept AS fields, len(kept)::INTEGER AS field_count FROM (
    SELECT *, CASE
        WHEN line_text = '' THEN ['']
        WHEN rtrim(line_text, field_delim) = '' THEN []
        ELSE string_split(rtrim(line_text, field_delim), field_delim)
    END AS kept
    FROM data_lines
)"""

NORMALIZED_FIELDS = rf"""{build_warehouse_ctes("ops.meter_readings")}
SELECT file_id, line_no, nulled AS fields, (len(nulled) - list_count(nulled))::INTEGER AS null_count
FROM (
    SELECT *, list_transform(fields, lambda f: nullif(nullif(f, ''), '\N')) AS nulled
    FROM data_lines
)"""

TYPED_SHIPMENTS = f"""{build_warehouse_ctes("ops.shipments")}
SELECT file_id, line_no, is_bad, {typed_columns("if(is_bad, NULL, strict)", SHIPMENT_COLUMNS)}
FROM records"""

REJOINED_TICKETS = rf"""{build_warehouse_ctes("crm.tickets")}, numbered AS (
    SELECT *, count(*) FILTER (len(fields) > 1 AND regexp_full_match(fields[1], '\d+'))
        OVER (PARTITION BY file_id ORDER BY line_no) AS record_no
    FROM data_lines
)
SELECT file_id, min(line_no) AS line_no, count(*) AS line_count,
    string_agg(line_text, chr(10) ORDER BY line_no) AS record_text,
    sum(len(fields) - 1) + 1 = width AS is_complete
FROM numbered GROUP BY file_id, record_no, width"""

RAW_CHECKSUMS = f"""{_ALL_TABLES_CTES}
SELECT table_name, count(line_no) AS line_count,
    {total(RAW_CHECKSUM, "line_no IS NOT NULL")} AS hash_sum
FROM text_tables LEFT JOIN data_lines USING (table_name) GROUP BY ALL"""

MIGRATION_PLAN = f"""{_ALL_TABLES_CTES}, sizes AS (
    SELECT table_name, file_id, count(line_no) AS lines
    FROM data_files LEFT JOIN raw_lines USING (file_id) GROUP BY ALL
)
SELECT table_name, table_name || '_snappy' AS target_name,
    '/migrated/' || split_part(table_name, '.', -1) || '_snappy' AS target_folder,
    count(*) OVER (PARTITION BY split_part(table_name, '.', -1)) > 1 AS folder_clash,
    partition_keys, if(is_flat, 'either', 'catalog') AS strategy, column_count,
    count(file_id) AS data_files, {total("lines")} AS line_count,
    coalesce(max(lines), 0) AS largest_file_lines
FROM text_tables LEFT JOIN sizes USING (table_name)
GROUP BY table_name, partition_keys, is_flat, column_count"""

SKIPPED_FILES = f"""{_ALL_TABLES_CTES}
SELECT file_id, table_name, file_name,
    CASE
        WHEN field_delim IS NULL THEN 'no_table'
        WHEN file_name NOT LIKE '%.lzo' THEN 'not_lzo'
        WHEN regexp_matches(file_name, '(^|/)[_.][^/]*$') THEN 'hidden'
        ELSE 'wrong_folder'
    END AS reason,
    count(*) AS line_count
FROM raw_files JOIN raw_lines USING (file_id) LEFT JOIN catalog_tables USING (table_name)
WHERE file_id NOT IN (SELECT file_id FROM data_files) GROUP BY ALL"""

DUPLICATE_FILES = f"""{_ALL_TABLES_CTES}, contents AS (
    SELECT file_id, table_name, arrived_at, list(line_text ORDER BY line_text) AS lines
    FROM data_lines GROUP BY ALL
)
SELECT file_id, table_name,
    first(file_id) OVER (PARTITION BY table_name, lines ORDER BY arrived_at, file_id)
        AS original_file_id,
    len(lines) AS line_count
FROM contents QUALIFY file_id != original_file_id"""

DETECTED_DELIMITERS = f"""{_ALL_TABLES_CTES}, votes AS (
    SELECT file_id, candidate, place, len(string_split(line_text, candidate)) AS field_count,
        count(*) AS lines
    FROM (
        SELECT *, unnest([',', '|', chr(9), ';', chr(1)]) AS candidate, unnest(range(5)) AS place
        FROM data_lines
    ) WHERE contains(line_text, candidate) GROUP BY ALL
), winners AS (
    FROM votes QUALIFY
        row_number() OVER (PARTITION BY file_id ORDER BY lines DESC, field_count DESC, place) = 1
)
SELECT file_id, table_name, candidate AS detected_delim, field_count::INTEGER AS field_count,
    coalesce(lines, 0) AS supporting_lines, count(*) AS line_count,
    candidate = field_delim AS agrees
FROM data_lines LEFT JOIN winners USING (file_id) GROUP BY ALL"""

LAYOUT_RUNS = f"""{_ALL_TABLES_CTES}, usual AS (
    SELECT *, sum(lines) OVER (PARTITION BY file_id) AS all_lines FROM (
        SELECT table_name, width, written_at, file_id, len(fields) AS field_count, count(*) AS lines
        FROM data_lines GROUP BY ALL
    ) QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY lines DESC, field_count DESC) = 1
), marked AS (
    SELECT *, field_count IS DISTINCT FROM
        lag(field_count) OVER (PARTITION BY table_name ORDER BY written_at, file_id) AS is_new
    FROM usual
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY table_name ORDER BY written_at, file_id)
        AS run_no
    FROM marked
)
SELECT table_name, run_no, field_count::INTEGER AS field_count, width AS declared_count,
    min(written_at) AS first_written_at, max(written_at) AS last_written_at,
    count(*) AS file_count, {total("all_lines")} AS line_count
FROM numbered GROUP BY ALL"""

_COLUMN_CELLS_JOIN = (
    "stored LEFT JOIN cells USING (table_name, col_name, data_type, is_scalar, is_text)"
)

PARSE_ERRORS = f"""{_ALL_TABLES_CTES}, commonest AS (
    SELECT table_name, col_name, field AS top_invalid FROM cells WHERE is_invalid GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY table_name, col_name ORDER BY count(*) DESC, field) = 1
)
SELECT table_name, col_name, data_type, count(*) FILTER (is_present) AS present_fields,
    count(*) FILTER (is_invalid) AS invalid_fields,
    count(DISTINCT file_id) FILTER (is_invalid) AS affected_files, top_invalid
FROM {_COLUMN_CELLS_JOIN} LEFT JOIN commonest USING (table_name, col_name) WHERE is_scalar GROUP BY ALL"""

NULL_MARKERS = rf"""{_ALL_TABLES_CTES}
SELECT table_name, col_name, count(*) FILTER (field = '\N') AS marker_fields,
    count(*) FILTER (field = '') AS empty_fields, count(line_no) - count(field) AS absent_fields,
    count(*) FILTER (is_present) AS present_fields,
    count(*) FILTER (
        is_present AND lower(trim(field, ' ')) IN ('', 'null', 'none', 'n/a', '-', '\n')
    ) AS lookalike_fields
FROM {_COLUMN_CELLS_JOIN} GROUP BY ALL"""

RENDERING_DRIFT = f"""{_ALL_TABLES_CTES}
SELECT table_name, col_name, count(strict) AS valid_fields,
    count(*) FILTER (strict != field) AS drifting_fields,
    min(field) FILTER (strict != field) AS example_raw,
    arg_min(strict, field) FILTER (strict != field) AS example_standard
FROM {_COLUMN_CELLS_JOIN} WHERE is_scalar AND NOT is_text AND data_type != 'binary' GROUP BY ALL"""

STRATEGY_DIFFERENCES = f"""{_ALL_TABLES_CTES}, losses AS (
    SELECT file_id, line_no, count(*) FILTER (is_text AND field = '') > 0 AS has_empty_text,
        count(*) FILTER (is_invalid AND lenient IS NOT NULL) AS cut,
        count(*) FILTER (is_invalid AND lenient IS NULL) AS nulled
    FROM cells GROUP BY ALL
)
SELECT table_name, count(*) FILTER (NOT is_bad AND NOT has_empty_text) AS same_lines,
    count(*) FILTER (NOT is_bad AND has_empty_text) AS empty_text_lines,
    count(*) FILTER (is_bad) AS bad_lines, {total("cut")} AS cut_values,
    {total("nulled")} AS nulled_values, {total("surplus")} AS dropped_values
FROM text_tables LEFT JOIN records USING (table_name) LEFT JOIN losses USING (file_id, line_no)
WHERE text_tables.is_flat GROUP BY ALL"""

SUGGESTED_TYPES = f"""{_ALL_TABLES_CTES}, trials AS (
    SELECT table_name, col_name, field, unnest(range(6)) AS place,
        unnest(['int', 'bigint', 'double', 'boolean', 'date', 'timestamp']) AS data_type
    FROM cells WHERE is_present AND cells.data_type = 'string'
), fitting AS (
    SELECT table_name, col_name, arg_min(data_type, place) AS suggestion FROM (
        SELECT table_name, col_name, data_type, place FROM trials GROUP BY ALL
        HAVING bool_and({FIELD_VALUE} IS NOT DISTINCT FROM field)
    ) GROUP BY ALL
)
SELECT table_name, col_name, count(*) FILTER (is_present) AS present_fields,
    (max(length(field)) FILTER (is_present))::INTEGER AS max_length,
    coalesce(suggestion, 'string') AS suggested_type
FROM {_COLUMN_CELLS_JOIN} LEFT JOIN fitting USING (table_name, col_name)
WHERE data_type = 'string' GROUP BY ALL"""

ENCODING_AUDIT = _ALL_TABLES_CTES + r"""
SELECT table_name, count(line_no) AS line_count,
    count(*) FILTER (regexp_matches(line_text, '[^\x00-\x7F]')) AS non_ascii_lines,
    count(*) FILTER (contains(line_text, chr(65533))) AS replacement_lines,
    count(*) FILTER (regexp_matches(array_to_string(fields, ''), '[\x00-\x1F\x7F]')) control_lines,
    count(*) FILTER (regexp_matches(line_text, '[\x{85}\x{2028}\x{2029}]')) AS separator_lines,
    count(*) FILTER (regexp_matches(line_text, '[\x{C2}\x{C3}][\x{80}-\x{BF}]')) AS garbled_lines
FROM text_tables LEFT JOIN data_lines USING (table_name) GROUP BY ALL"""

# Exact baselines used to validate the approximate queries.
COLUMN_CARDINALITY = f"""{_ALL_TABLES_CTES}
SELECT table_name, col_name, count(*) FILTER (is_present) AS present_fields,
    count(DISTINCT field) FILTER (is_present) AS distinct_fields
FROM {_COLUMN_CELLS_JOIN} GROUP BY ALL"""

LINE_LENGTHS = f"""{_ALL_TABLES_CTES}
SELECT table_name, list(strlen(line_text) ORDER BY strlen(line_text)) AS sizes
FROM data_lines GROUP BY ALL"""

DATA_AND_ORPHAN_FILES = f"""{_ALL_TABLES_CTES}
SELECT file_id, table_name, count(*) AS line_count FROM raw_files JOIN raw_lines USING (file_id)
WHERE table_name IS NULL OR file_id IN (SELECT file_id FROM data_files) GROUP BY ALL"""
