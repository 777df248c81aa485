"""Migrate a catalog table, or raw LZO files with a catalog schema, to Parquet.

Both migrations write ``<destination>/<table>_snappy``, register ``<database>.<table>_snappy``, read
it back through the catalog and compare it with the source. On any failure they roll back and raise.
Source metrics are collected during the write, so each side is scanned once and no row is shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tableferry.errors import (
    BadInputError,
    BadLinesError,
    MismatchError,
    UnsupportedTableError,
)
from tableferry.frames import local_frame, materialize
from tableferry.functions import fields
from tableferry.functions.equality import wrapping_sum
from tableferry.functions.murmur import text_checksum
from tableferry.functions.sql import quote_all
from tableferry.functions.text import supports_row_text
from tableferry.operators.checksums import (
    Digest,
    digest,
    digest_totals,
    partition_digests,
)
from tableferry.operators.records import (
    ERROR_COLUMN,
    PARSE_ERROR_MESSAGE,
    FIELDS_COLUMN,
    LOSS_COLUMNS,
    parse_lenient,
    parse_strict,
    require_flat_schema,
)
from tableferry.operators.sides import SIDE_FILTERS
from tableferry.operators.verify import (
    compare_digests,
    same_schema,
    verify_tables_strict,
)
from tableferry.sinks.parquet import write_with_metrics
from tableferry.sinks.publish import build_target_definition
from tableferry.sinks.target import NewTarget
from tableferry.sources.catalog import describe_table
from tableferry.sources.lzo import LzoFolder
from tableferry.sources.tables import PREVIEW_ROWS, read_table, table_lines

log = logging.getLogger(__name__)

_RAW_CHECKSUM_AGG = f"{wrapping_sum('_raw_checksum')} AS raw_checksum"


class Gate(str, Enum):
    """Quality gate: what must match between source and target for a migration to succeed."""

    STRICT = "strict"
    """Schema, row count, checksum and fingerprint."""
    EXACT = "exact"
    """All ``STRICT`` checks, then a row-level comparison, which shuffles both tables."""
    FINGERPRINT = "fingerprint"
    """Schema, row count and fingerprint. Skips the checksum, so no row leaves the JVM."""
    CHECKSUM = "checksum"
    """Checksum only."""
    RAW = "raw"
    """Checksum of the raw text. Even parsing '1.50' as the double 1.5 fails this check."""

    @property
    def takes_checksums(self) -> bool:
        return self is not Gate.FINGERPRINT


class DataLossCounts(NamedTuple):
    """Counts of values lost when a table's raw text is parsed with its catalog schema."""

    nulled: int = 0
    cut: int = 0
    surplus: int = 0


@dataclass(frozen=True)
class Migration:
    """Validation results of a migration. ``target.roll_back()`` undoes it within the same run.

    Check ``losses`` before deleting the source: those values are missing from the target even when
    ``matches`` is true. ``losses`` is ``None`` if the table's declared reader was used, because
    that reader does not report data loss.
    """

    target: NewTarget
    source_digest: Digest
    target_digest: Digest
    same_schema: bool
    preview: Sequence[Row]
    raw_checksum: int | None = None
    partitions: DataFrame | None = None
    losses: DataLossCounts | None = DataLossCounts()

    @property
    def matches(self) -> bool:
        """Whether source and target have the same schema, row count, checksum and fingerprint."""
        return self.same_schema and self.source_digest == self.target_digest

    def report(self) -> DataFrame:
        """Return the validation results as a single-row DataFrame."""
        source = self.source_digest
        target = self.target_digest
        counts = (source.row_count, target.row_count)
        checksums = (source.checksum, target.checksum, self.raw_checksum)
        return local_frame(
            self.target.spark,
            [(*counts, *checksums, self.matches)],
            "source_rows bigint, target_rows bigint, source_checksum bigint,"
            " target_checksum bigint, raw_checksum bigint, matches boolean",
        )

    def partition_report(self) -> DataFrame:
        """Return source and target row counts and checksums for each partition."""
        if self.partitions is None:
            raise ValueError("the migration was not run with per_partition=True")
        return self.partitions.selectExpr(
            *quote_all(self.target.table.partition_keys),
            "source_rows",
            "copy_rows AS target_rows",
            "source_checksum",
            "copy_checksum AS target_checksum",
        )


def migrate_table(
    spark: SparkSession,
    destination: str,
    database: str,
    table: str,
    *,
    gate: Gate | str = Gate.STRICT,
    partition_by: Sequence[str] | None = None,
    gather: bool = True,
    per_partition: bool = False,
    own_reader: bool = False,
    preview_rows: int = PREVIEW_ROWS,
) -> Migration:
    """Migrate a table as read through the catalog, preserving columns, comments and partitions.

    ``partition_by`` overrides the target's partition keys. Rows are then shuffled to avoid small
    files; disable ``gather`` to skip the shuffle when there are only a few partitions.
    ``per_partition`` adds per-partition validation results. ``own_reader`` uses the table's
    declared reader even for plain delimited text. The first ``preview_rows`` rows are printed.
    """
    gate = Gate(gate)
    source = describe_table(spark, database, table, own_reader)
    layout = source if partition_by is None else source.partitioned_by(partition_by)
    partition_keys = layout.partition_keys
    if gate is Gate.RAW or (
        gate is Gate.CHECKSUM and not supports_row_text(source.schema)
    ):
        raise UnsupportedTableError(
            f"the {gate.value} gate cannot check {source.full_name}"
        )

    if source.text_format is None:
        input_df, loss_columns = read_table(spark, source), ()
    else:
        lines_df = table_lines(spark, source)
        input_df, loss_columns = (
            parse_lenient(lines_df, source, with_losses=True),
            LOSS_COLUMNS,
        )
    source_df = input_df.selectExpr(*quote_all(layout.column_names))
    with NewTarget(
        spark, build_target_definition(layout, destination), [source.location]
    ) as target:
        expected, metrics = write_with_metrics(
            input_df,
            target.folder,
            source_df.columns,
            partition_keys,
            gather=gather and partition_keys != source.partition_keys,
            with_checksum=gate.takes_checksums,
            also_measure=[F.sum(name).alias(name) for name in loss_columns],
        )
        target_df, preview = _publish(target, preview_rows)
        if per_partition:
            actual, partition_stats_df = _collect_partition_digests(
                source_df, target_df, partition_keys, expected
            )
        else:
            actual, partition_stats_df = (
                digest(target_df, source_df.columns, gate.takes_checksums),
                None,
            )
        losses = (
            DataLossCounts(*(metrics[name] or 0 for name in loss_columns))
            if loss_columns
            else None
        )
        migration = Migration(
            target,
            expected,
            actual,
            same_schema(source_df, target_df),
            preview,
            None,
            partition_stats_df,
            losses,
        )
        _enforce_quality_gate(gate, migration, source_df)
    if any(losses or ()):
        log.warning(
            "The text of %s has values that its rows lack: %s", source.full_name, losses
        )
    return migration


def migrate_files(
    spark: SparkSession,
    source_dir: str,
    destination: str,
    database: str,
    table: str,
    delimiter: str = ",",
    *,
    is_pattern: bool = False,
    fail_fast: bool = False,
    gate: Gate | str = Gate.STRICT,
    report_raw_checksum: bool = True,
    preview_rows: int = PREVIEW_ROWS,
) -> Migration:
    """Migrate the ``.lzo`` files in ``source_dir`` using the schema of a catalog table.

    The delimiter is a literal, or a Java regular expression if ``is_pattern`` is set. The first
    malformed line aborts the write. Unless ``fail_fast`` is set, a read-only pass then counts the
    malformed lines for the error message. If ``report_raw_checksum`` is false, the raw text is
    hashed only when the gate requires it. Timestamps are kept as written, without a time zone.
    """
    gate = Gate(gate)
    source = describe_table(spark, database, table).with_times_as(TimestampNTZType())
    require_flat_schema(source)
    files = LzoFolder(spark, source_dir)
    files.require_data()

    parsed_df = parse_strict(files.lines(), source, delimiter, is_pattern)
    source_df = parsed_df.selectExpr(*quote_all(source.column_names))
    if gate is Gate.RAW or (report_raw_checksum and gate.takes_checksums):
        parsed_df = parsed_df.withColumn(
            "_raw_checksum", text_checksum(fields.raw_text(FIELDS_COLUMN))
        )
    source_paths = [source_dir, source.location]
    with NewTarget(
        spark, build_target_definition(source, destination), source_paths
    ) as target:
        expected, raw_checksum = _write_records(
            parsed_df.drop(FIELDS_COLUMN), target, gate, fail_fast
        )
        target_df, preview = _publish(target, preview_rows)
        actual = digest(target_df, source.column_names, gate.takes_checksums)
        migration = Migration(
            target,
            expected,
            actual,
            same_schema(source_df, target_df),
            preview,
            raw_checksum,
        )
        _enforce_quality_gate(gate, migration, source_df)
    return migration


def _write_records(
    parsed_df: DataFrame, target: NewTarget, gate: Gate, fail_fast: bool
) -> tuple[Digest, int | None]:
    """Write parsed records and return their digest and raw checksum. Raise if any is malformed."""
    raw_checksum_aggs = (
        [F.expr(_RAW_CHECKSUM_AGG)] if "_raw_checksum" in parsed_df.columns else []
    )
    try:
        source_digest, metrics = write_with_metrics(
            parsed_df.filter(
                f"assert_true({ERROR_COLUMN} IS NULL, {PARSE_ERROR_MESSAGE}) IS NULL"
            ),
            target.folder,
            target.table.column_names,
            with_checksum=gate.takes_checksums,
            also_measure=raw_checksum_aggs,
        )
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        if fail_fast:
            raise BadInputError(error.getMessageParameters()["errorMessage"]) from error
        sample_error = F.expr(
            f"min(if({ERROR_COLUMN} IS NULL, NULL, {PARSE_ERROR_MESSAGE}))"
        )
        stats_df = parsed_df.agg(
            F.count("*"),
            F.count(ERROR_COLUMN),
            *(raw_checksum_aggs or [F.lit(None)]),
            sample_error,
        )
        raise BadLinesError(*stats_df.first()) from error
    return source_digest, metrics.get("raw_checksum")


def _collect_partition_digests(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str], expected: Digest
) -> tuple[Digest, DataFrame]:
    """Return the target digest, and per-partition row counts and checksums for both sides.

    Fingerprints include the partition keys, so matching totals imply that every row is in the
    correct partition and the target's metrics also apply to the source. The source is rescanned
    only if the totals differ.
    """
    with_checksum = expected.checksum is not None
    digests_df = materialize(
        partition_digests(target_df, keys, source_df.columns, with_checksum)
    )
    totals = digests_df.agg(*digest_totals()).first()
    actual = Digest(
        totals.rows, totals.checksum if with_checksum else None, totals.fingerprint
    )
    if actual != expected:
        return actual, compare_digests(source_df, target_df, keys, with_checksum)
    metric_columns = {
        side + name: F.col(name)
        for side in SIDE_FILTERS
        for name in ("rows", "checksum")
    }
    return actual, digests_df.withColumns(metric_columns)


def _publish(target: NewTarget, preview_rows: int) -> tuple[DataFrame, list[Row]]:
    """Register the target, print a preview, and return the target DataFrame and preview rows.

    Preview values are cast to strings because Python cannot represent every Spark timestamp.
    """
    target_df = target.publish()
    if not preview_rows:
        return target_df, []
    strings_df = target_df.selectExpr(
        *(f"string({name}) AS {name}" for name in quote_all(target_df.columns))
    )
    preview = strings_df.take(preview_rows)
    local_frame(target.spark, preview, strings_df.schema).show(preview_rows)
    return target_df, preview


def _enforce_quality_gate(
    gate: Gate, migration: Migration, source_df: DataFrame
) -> None:
    expected = migration.source_digest
    actual = migration.target_digest
    if gate is Gate.RAW:
        passed = actual.checksum == migration.raw_checksum
    elif gate is Gate.CHECKSUM:
        passed = actual.checksum == expected.checksum
    else:
        passed = migration.matches
    if passed and gate is Gate.EXACT:
        passed = (
            verify_tables_strict(source_df, migration.target.rows()).first().matches
        )
    table_name = migration.target.table.full_name
    if not passed:
        message = f"{table_name} failed the {gate.value} gate"
        raise MismatchError(message, expected, actual, migration.raw_checksum)
    log.info("%s passed the %s gate with %s", table_name, gate.value, actual)
