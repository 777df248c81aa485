"""Test each built-in query against an independent reference result."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from tableferry.queries import (
    ledger,
    ledger_sql,
    migrations,
    migrations_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    to_multiset,
)

EXACT_REFERENCE_SQL = {
    ledger.approx_missing_rows: ledger_sql.MISSING_ROWS,
    ledger.canonical_rows: ledger_sql.CANONICAL_ROWS,
    ledger.checksum_after_changes: ledger_sql.CHECKSUM_AFTER_CHANGES,
    ledger.checksum_blind_spots: ledger_sql.CHECKSUM_FALSE_MATCHES,
    ledger.checksum_manifest: ledger_sql.CHECKSUM_MANIFEST,
    ledger.column_statistics: ledger_sql.COLUMN_STATISTICS,
    ledger.diff_cells: ledger_sql.DIFFERING_CELLS,
    ledger.diff_keys: ledger_sql.DIFFERING_KEYS,
    ledger.diff_rows: ledger_sql.DIFFERING_ROWS,
    ledger.discover_row_keys: ledger_sql.ROW_KEYS,
    ledger.duplicate_keys: ledger_sql.DUPLICATE_KEYS,
    ledger.locate_mismatch_ranges: ledger_sql.MISMATCH_RANGES,
    ledger.partition_key_report: ledger_sql.PARTITION_KEY_REPORT,
    ledger.row_checksums: ledger_sql.ROW_CHECKSUMS,
    ledger.table_checksum: ledger_sql.TABLE_CHECKSUM,
    ledger.verify_columns: ledger_sql.COLUMN_VERDICTS,
    ledger.verify_manifest: ledger_sql.MANIFEST_VERDICTS,
    ledger.verify_nested_tables: ledger_sql.DIFFERING_DEVICES,
    ledger.verify_partitions: ledger_sql.PARTITION_VERDICTS,
    ledger.verify_tables: ledger_sql.CHECKSUM_VERDICT,
    ledger.verify_tables_strict: ledger_sql.STRICT_VERDICT,
    ledger.verify_with_tolerance: ledger_sql.TOLERANT_VERDICTS,
    migrations.merge_changes: migrations_sql.MERGED_LEDGER,
    migrations.migrate_by_branch: migrations_sql.MIGRATION_BY_BRANCH,
    migrations.migrate_nested_table: migrations_sql.MIGRATED_DEVICES,
    migrations.migrate_rejoined_records: migrations_sql.MIGRATED_TICKETS,
    migrations.migrate_table: migrations_sql.LEDGER_MIGRATION,
    migrations.migrate_with_quarantine: migrations_sql.QUARANTINED_SHIPMENTS,
    migrations.publish_external: migrations_sql.PUBLISHED_ENTRIES,
    migrations.publish_like: migrations_sql.PUBLISHED_INVOICE_COLUMNS,
    migrations.restore_text_table: migrations_sql.RESTORED_LINES,
    streams.stream_apply_changes: streams_sql.CHANGED_ENTRIES,
    streams.stream_migrate_files: streams_sql.GOOD_PAGE_HITS,
    streams.stream_raw_checksums: streams_sql.DAILY_RAW_CHECKSUMS,
    streams.stream_verify_copy: streams_sql.UNMATCHED_ROWS,
    warehouse.apply_table_schema: warehouse_sql.TYPED_SHIPMENTS,
    warehouse.detect_delimiters: warehouse_sql.DETECTED_DELIMITERS,
    warehouse.duplicate_files: warehouse_sql.DUPLICATE_FILES,
    warehouse.encoding_audit: warehouse_sql.ENCODING_AUDIT,
    warehouse.infer_column_types: warehouse_sql.SUGGESTED_TYPES,
    warehouse.layout_changes: warehouse_sql.LAYOUT_RUNS,
    warehouse.normalize_nulls: warehouse_sql.NORMALIZED_FIELDS,
    warehouse.null_marker_profile: warehouse_sql.NULL_MARKERS,
    warehouse.parse_error_profile: warehouse_sql.PARSE_ERRORS,
    warehouse.plan_migration: warehouse_sql.MIGRATION_PLAN,
    warehouse.raw_checksum: warehouse_sql.RAW_CHECKSUMS,
    warehouse.rejoin_broken_lines: warehouse_sql.REJOINED_TICKETS,
    warehouse.rendering_drift: warehouse_sql.RENDERING_DRIFT,
    warehouse.skipped_files: warehouse_sql.SKIPPED_FILES,
    warehouse.split_fields: warehouse_sql.SPLIT_FIELDS,
    warehouse.strategy_differences: warehouse_sql.STRATEGY_DIFFERENCES,
}


@pytest.mark.parametrize("query", EXACT_REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXACT_REFERENCE_SQL[query])


def test_preview_returns_up_to_ten_table_rows(spark, data_dir):
    _, rows = run_duckdb_query(data_dir, "FROM ledger_entries")
    preview = to_multiset(migrations.preview_table(spark, data_dir))
    assert preview.total() == min(10, len(rows))
    assert preview <= to_multiset(rows)


def test_parquet_footer_value_counts_match_row_count(spark, data_dir):
    columns, rows = run_duckdb_query(data_dir, "FROM ledger_entries")
    audit_df = migrations.audit_parquet_files(spark, data_dir).filter(
        "stored_bytes > 0"
    )
    expected = [(name, "SNAPPY", len(rows)) for name in columns if rows]
    assert_rows_equal(audit_df.select("col_name", "codec", "value_count"), expected)


def test_ten_percent_sample_is_unbiased_and_matches_reference(spark, data_dir):
    _, rows = run_duckdb_query(data_dir, ledger_sql.KEY_VERDICTS)
    expected = [
        (key, source, target, status is not None)
        for key, status, source, target in rows
    ]
    sample = ledger.verify_by_sample(spark, data_dir).collect()
    assert to_multiset(sample) <= to_multiset(expected)

    sampled_ids = {row.entry_id for row in sample}
    _, months = run_duckdb_query(
        data_dir,
        "SELECT list(DISTINCT entry_id) FROM ledger_entries GROUP BY book_year, book_month",
    )
    groups = [
        [r[0] for r in expected],
        [r[0] for r in expected if r[3]],
        *(m[0] for m in months),
    ]
    for ids in groups:
        assert (
            abs(len(sampled_ids.intersection(ids)) - len(ids) / 10)
            <= 1.5 * len(ids) ** 0.5 + 1
        )


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    _, exact = run_duckdb_query(data_dir, warehouse_sql.COLUMN_CARDINALITY)
    estimates = warehouse.approx_column_cardinality(spark, data_dir).collect()
    for actual, expected in zip(sorted(estimates), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert abs(actual.distinct_estimate - expected[3]) <= max(2, 0.05 * expected[3])
        assert (actual.distinct_estimate == 0) == (actual.present_fields == 0)


def test_line_length_percentiles_are_within_half_a_percent(spark, data_dir):
    exact = dict(run_duckdb_query(data_dir, warehouse_sql.LINE_LENGTHS)[1])
    estimates = warehouse.approx_line_lengths(spark, data_dir).collect()
    assert sorted(row.table_name for row in estimates) == sorted(exact)
    for row in estimates:
        lengths = exact[row.table_name]
        assert row[1:4] == (len(lengths), sum(lengths), lengths[-1])
        for quantile, length in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert length in lengths
            assert bisect_left(lengths, length) <= (quantile + 0.005) * len(lengths) + 1
            assert (
                bisect_right(lengths, length) >= (quantile - 0.005) * len(lengths) - 1
            )


def test_data_and_orphan_files_are_attributed_to_known_tables(spark, data_dir):
    _, files = run_duckdb_query(data_dir, warehouse_sql.DATA_AND_ORPHAN_FILES)
    predictions = warehouse.attribute_stray_files(spark, data_dir).collect()
    assert_rows_equal([row[:3] for row in predictions], files)
    assert {row.predicted_table for row in predictions} <= {
        file[1] for file in files
    } - {None}


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.85), ("sf0.1", 0.97)])
def test_holdout_file_attribution_meets_accuracy_threshold(
    spark, data_root, scale, accuracy
):
    predictions = warehouse.attribute_stray_files(
        spark, str(data_root / scale)
    ).collect()
    is_correct = [
        row.predicted_table == row.table_name for row in predictions if row.table_name
    ]
    assert sum(is_correct) / len(is_correct) >= accuracy


def test_all_data_files_are_ranked_by_anomaly_score(spark, data_dir):
    _, files = run_duckdb_query(data_dir, warehouse_sql.DATA_AND_ORPHAN_FILES)
    ranked = warehouse.flag_unusual_files(spark, data_dir).collect()
    assert_rows_equal([row[:3] for row in ranked], [file for file in files if file[1]])
    assert all(math.isfinite(row.score) for row in ranked)
    for table in {row.table_name for row in ranked}:
        table_files = [
            (-r.score, r.file_id, r.deviation_rank)
            for r in ranked
            if r.table_name == table
        ]
        assert [rank for *_, rank in sorted(table_files)] == list(
            range(1, len(table_files) + 1)
        )
