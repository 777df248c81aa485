"""Archive only the source files whose lines are all present in the migrated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.frames import local_frame
from tableferry.functions.sql import quote_all, zero_if_null
from tableferry.operators.joins import join_lookup
from tableferry.operators.records import ERROR_COLUMN, parse_strict, require_flat_text
from tableferry.plans.cutover import resolve_source_and_target
from tableferry.sinks.batches import BatchStore
from tableferry.sinks.parquet import read_parquet, write_parquet
from tableferry.sinks.target import require_disjoint_paths
from tableferry.sources.catalog import TableDefinition
from tableferry.sources.lzo import LzoFolder
from tableferry.sources.tables import read_table

_REPORT_SCHEMA = (
    "file_name string, line_count bigint, matched_lines bigint, action string"
)


def archive_source_files(
    spark: SparkSession,
    archive_dir: str,
    database: str,
    table: str,
    file_order_df: DataFrame | None = None,
) -> DataFrame:
    """Move a text table's files to ``archive_dir`` if ``<table>_snappy`` contains all their lines.

    Files are processed in order, and each valid line is matched one-to-one with an equal target
    row. Archived files are matched first, so a rerun never reuses their rows. The remaining files
    are ordered by the columns of ``file_order_df`` other than ``file_name`` (by default, the file
    timestamp), with ties broken by name.

    Returns each file's ``line_count``, ``matched_lines`` and ``action`` (``retired`` or ``kept``).
    This report is saved in ``archive_dir`` before any file is moved. Nothing is deleted.
    A cutover needs the complete source, so archive files afterwards, using the original table name.
    """
    source, target = resolve_source_and_target(spark, database, table)
    require_flat_text(source)
    require_disjoint_paths(spark, archive_dir, [source.location, target.location])
    source_files = LzoFolder(spark, source.location)
    archived_files = LzoFolder(spark, archive_dir)
    if not source_files.volume.files:
        return local_frame(spark, [], _REPORT_SCHEMA)

    file_order_df = (
        source_files.files().drop("length") if file_order_df is None else file_order_df
    )
    sort_key = F.struct(
        *quote_all(file_order_df.drop("file_name").columns), "file_name"
    ).alias("turn")
    files_df = (
        source_files.files()
        .select("file_name")
        .join(file_order_df, "file_name", "left")
    )
    files_df = files_df.groupBy("file_name").agg(F.min(sort_key).alias("turn"))
    lines_df = join_lookup(
        _parse_lines(source_files, source),
        files_df,
        "file_name",
        source_files.volume.files,
    )
    available_rows_df = read_table(spark, target).selectExpr(
        f"{_row_struct_expr(source)} AS row", "1 AS n"
    )
    if archived_files.volume.files:
        available_rows_df = available_rows_df.union(
            _parse_lines(archived_files, source).selectExpr("row", "-1")
        )

    report_df = (
        files_df.join(_matches(lines_df, available_rows_df), "file_name", "left")
        .selectExpr("file_name", *zero_if_null("line_count", "matched_lines"))
        .selectExpr("*", "if(line_count = matched_lines, 'retired', 'kept') AS action")
    )
    report_store = BatchStore(spark, storage.join(archive_dir, "_verdicts"))
    with report_store.commit(report_store.next_number()) as report_folder:
        write_parquet(report_df, report_folder)
    report_df = read_parquet(spark, report_folder.path, report_df.schema)
    for (file_name,) in (
        report_df.filter("action = 'retired'").select("file_name").toLocalIterator()
    ):
        storage.move(
            spark,
            storage.join(source.location, file_name),
            storage.join(archive_dir, file_name),
        )
    return report_df


def _row_struct_expr(table: TableDefinition) -> str:
    return f"struct({', '.join(quote_all(table.column_names))})"


def _parse_lines(files: LzoFolder, table: TableDefinition) -> DataFrame:
    """Return each line's ``file_name`` and parsed ``row``, which is null for a malformed line."""
    lines_df = files.lines().withColumnRenamed("file_name", "_file")
    parsed_df = parse_strict(
        lines_df, table, table.text_format.delimiter, keep=["_file"]
    )
    return parsed_df.selectExpr(
        "_file AS file_name",
        f"if({ERROR_COLUMN} IS NULL, {_row_struct_expr(table)}, NULL) row",
    )


def _matches(lines_df: DataFrame, available_rows_df: DataFrame) -> DataFrame:
    """Allocate target rows to files in order, and count each file's total and matched lines.

    Both sides are pre-aggregated, so a row's window has one entry per file containing that row.
    """
    counts_df = (
        lines_df.select("row", "turn")
        .unionByName(available_rows_df, allowMissingColumns=True)
        .groupBy("row", "turn")
        .agg(F.count("turn").alias("lines"), F.expr("coalesce(sum(n), 0) AS copies"))
    )
    remaining_copies = F.expr("sum(copies - lines)").over(
        Window.partitionBy("row").orderBy("turn")
    )
    return (
        counts_df.withColumn("spare", remaining_copies)
        .filter("turn IS NOT NULL")
        .groupBy("turn.file_name")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(greatest(lines + least(spare, 0), 0)) AS matched_lines"),
        )
    )
