"""Migrate the valid lines of a text table and quarantine malformed lines with their errors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.errors import MismatchError
from tableferry.functions.sql import quote_all
from tableferry.operators.records import (
    ERROR_COLUMN,
    FIELDS_COLUMN,
    parse_strict,
    require_flat_text,
)
from tableferry.sinks.parquet import read_parquet, write_parquet, write_verified
from tableferry.sinks.publish import build_target_definition
from tableferry.sinks.target import NewTarget
from tableferry.sources.catalog import TableDefinition
from tableferry.storage import OwnFolder

# Relative to the data directory. Table readers skip it because of the leading underscore.
QUARANTINE_DIR = "_quarantine/lines"


@dataclass(frozen=True)
class QuarantineResult:
    """Line counts and quarantined records. Every input line is either valid or quarantined."""

    good_rows: int
    bad_lines: int
    quarantine: DataFrame


def get_lineage_columns(lines_df: DataFrame) -> list[str]:
    """Return the columns that identify a line's origin: all except ``line_text``."""
    return [name for name in lines_df.columns if name != "line_text"]


def write_with_quarantine(
    lines_df: DataFrame,
    source: TableDefinition,
    folder: OwnFolder,
    keep_lineage: bool = False,
) -> QuarantineResult:
    """Write and verify valid rows in ``folder``, and quarantine malformed lines in a subdirectory.

    The input is rescanned for the quarantine only if the first pass finds a malformed line.
    """
    lineage_columns = get_lineage_columns(lines_df)
    parsed_df = parse_strict(
        lines_df, source, source.text_format.delimiter, keep=lineage_columns
    ).drop(FIELDS_COLUMN)
    columns = [*(lineage_columns if keep_lineage else []), *source.column_names]
    observation = Observation()
    valid_df = parsed_df.observe(observation, F.expr("count(*) AS lines")).filter(
        f"{ERROR_COLUMN} IS NULL"
    )
    valid_count = write_verified(
        valid_df.selectExpr(*quote_all(columns)), folder
    ).row_count
    line_count = observation.get["lines"]

    is_invalid = f"{ERROR_COLUMN} IS NOT NULL" if valid_count < line_count else "false"
    invalid_df = parsed_df.filter(is_invalid).selectExpr(
        *quote_all(lineage_columns), f"{ERROR_COLUMN}.*"
    )
    quarantine_folder = OwnFolder(
        folder.spark, storage.join(folder.path, QUARANTINE_DIR)
    )
    write_parquet(invalid_df.hint("rebalance"), quarantine_folder)
    quarantine_df = read_parquet(
        folder.spark, quarantine_folder.path, invalid_df.schema
    )
    invalid_count = quarantine_df.count()
    if valid_count + invalid_count != line_count:
        raise MismatchError(
            f"{valid_count} rows and {invalid_count} bad lines from {line_count} lines"
        )
    return QuarantineResult(valid_count, invalid_count, quarantine_df)


def migrate_with_quarantine(
    lines_df: DataFrame, source: TableDefinition, destination: str
) -> tuple[NewTarget, QuarantineResult]:
    """Migrate the valid lines of a text table to ``<table>_snappy`` and quarantine the rest.

    ``lines_df`` has ``line_text`` and any lineage columns, as returned by ``scan_lzo_text``.
    The quarantine keeps the lineage columns so each malformed line can be traced and reprocessed.
    """
    require_flat_text(source)
    spark = lines_df.sparkSession
    with NewTarget(
        spark, build_target_definition(source, destination), [source.location]
    ) as target:
        result = write_with_quarantine(lines_df, source, target.folder)
        published_count = target.publish().count()
        if published_count != result.good_rows:
            raise MismatchError(
                f"the catalog serves {published_count} of {result.good_rows} rows"
            )
    return target, result
