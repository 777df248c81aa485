"""Migrate multiple text tables in a single run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tableferry import errors, storage
from tableferry.frames import local_frame
from tableferry.functions.sql import quote
from tableferry.operators.records import require_delimited_text
from tableferry.plans.migrate import Gate, migrate_files, migrate_table
from tableferry.sources.catalog import TableDefinition, describe_table
from tableferry.sources.tables import table_lines
from tableferry.threads import MAX_CONCURRENT_JOBS, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _MigrationResult:
    status: str
    line_count: int | None = None
    target_rows: int | None = None
    target_checksum: int | None = None
    detail: str | None = None


def list_tables(spark: SparkSession, databases: Sequence[str]) -> list[TableDefinition]:
    """List every non-temporary table in the given databases, so reports can cover them all."""
    return [
        describe_table(spark, database, row.tableName)
        for database in databases
        for row in spark.sql(f"SHOW TABLES IN {quote(database)}").collect()
        if not row.isTemporary
    ]


def migrate_warehouse(
    spark: SparkSession,
    tables: Sequence[TableDefinition],
    destination: str,
    *,
    through_catalog: bool = False,
    gate: Gate | str = Gate.STRICT,
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> DataFrame:
    """Migrate each text table and return a status report with one row per input table.

    Uses ``migrate_table`` if ``through_catalog`` is set, otherwise ``migrate_files``. Targets are
    written to ``<destination>/<database>/<table>_snappy`` to avoid name collisions across
    databases.

    ``status`` is ``migrated``; ``skipped`` for a non-text table; ``rejected`` for a partitioned,
    nested or custom-format table; ``no_input``; ``refused`` if the target exists; ``rolled_back``
    after malformed lines or a mismatch; or ``failed``, e.g. for a missing folder. ``detail`` gives
    the reason, or the values lost during migration. A failed table does not stop the others.
    """

    def try_migrate(table: TableDefinition) -> _MigrationResult:
        try:
            folder = storage.join(destination, table.database)
            return _run_table_migration(
                spark, table, folder, through_catalog, Gate(gate)
            )
        except (
            errors.MigrationError,
            PySparkException,
            Py4JJavaError,
            OSError,
        ) as error:
            log.exception("Could not migrate %s", table.full_name)
            return _MigrationResult("failed", detail=str(error))

    results = run_concurrently(
        spark, (partial(try_migrate, table) for table in tables), max_workers
    )
    return local_frame(
        spark,
        (
            (t.full_name, *astuple(result))
            for t, result in zip(tables, results, strict=True)
        ),
        "table_name string, status string, line_count bigint, target_rows bigint,"
        " target_checksum bigint, detail string",
    )


def _run_table_migration(
    spark: SparkSession,
    table: TableDefinition,
    destination: str,
    through_catalog: bool,
    gate: Gate,
) -> _MigrationResult:
    if not table.is_text:
        return _MigrationResult(
            "skipped", detail=f"{table.full_name} is not a text table"
        )
    table_args = (destination, table.database, table.name)
    options = {"gate": gate, "preview_rows": 0}
    try:
        if through_catalog:
            migration = migrate_table(spark, *table_args, **options)
        else:
            require_delimited_text(table)
            delimiter = table.text_format.delimiter
            migration = migrate_files(
                spark,
                table.location,
                *table_args,
                delimiter,
                report_raw_checksum=False,
                **options,
            )
    except errors.UnsupportedTableError as error:
        line_count = table_lines(spark, table).count() if table.text_format else None
        return _MigrationResult("rejected", line_count, detail=str(error))
    except errors.NoInputError as error:
        if through_catalog or not storage.exists(spark, table.location):
            raise
        return _MigrationResult("no_input", 0, detail=str(error))
    except errors.RefusedError as error:
        return _MigrationResult("refused", detail=str(error))
    except errors.BadLinesError as error:
        return _MigrationResult("rolled_back", error.line_count, detail=str(error))
    except errors.MismatchError as error:
        return _MigrationResult(
            "rolled_back", error.expected.row_count, detail=str(error)
        )
    source = migration.source_digest
    target = migration.target_digest
    detail = str(migration.losses) if any(migration.losses or ()) else None
    return _MigrationResult(
        "migrated", source.row_count, target.row_count, target.checksum, detail
    )
