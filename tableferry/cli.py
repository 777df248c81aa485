"""Migrate LZO text tables to Snappy Parquet and verify that no data was lost.

Each command saves a full report and prints a preview, with failing rows first. The exit status
is 1 if the job failed or detected a problem. The master, the metastore and all other settings
come from spark-submit.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.errors import MigrationError
from tableferry.frames import local_frame
from tableferry.operators import (
    attribution,
    field_profiles,
    inventory,
    line_profiles,
    outliers,
    type_profiles,
)
from tableferry.operators.records import require_flat_text
from tableferry.operators.verify import compare_digests
from tableferry.plans import (
    audit,
    compact,
    cutover,
    deliveries,
    export,
    migrate,
    quarantine,
    repair,
    restore,
    resume,
    retire,
    split,
    warehouse,
)
from tableferry.plans.incremental import GrowingTarget
from tableferry.sinks.parquet import read_parquet
from tableferry.sinks.publish import TARGET_SUFFIX
from tableferry.sinks.revisions import Revision
from tableferry.sources.catalog import TableDefinition, describe_table
from tableferry.sources.lzo import LzoFolder
from tableferry.sources.tables import read_table
from tableferry.sources.warehouse import read_warehouse

log = logging.getLogger("tableferry")

PRINTED_ROWS = 100

PROFILES = {
    "cardinality": field_profiles.approx_column_cardinality,
    "column-types": type_profiles.infer_column_types,
    "delimiters": line_profiles.detect_delimiters,
    "duplicate-files": inventory.duplicate_files,
    "encodings": line_profiles.encoding_audit,
    "layouts": line_profiles.layout_changes,
    "line-lengths": line_profiles.approx_line_lengths,
    "null-markers": field_profiles.null_marker_profile,
    "parse-errors": field_profiles.parse_error_profile,
    "raw-checksums": line_profiles.raw_checksums,
    "rendering-drift": type_profiles.rendering_drift,
    "skipped-files": inventory.skipped_files,
    "strategies": type_profiles.strategy_differences,
    "stray-files": attribution.attribute_stray_files,
    "unusual-files": outliers.flag_unusual_files,
}

_ARGUMENTS = {
    "source": {"help": "folder of .lzo files"},
    "destination": {
        "help": "parent folder; the files go to <destination>/<table>_snappy"
    },
    "database": {"help": "database of the source table"},
    "databases": {"nargs": "+", "help": "databases whose LZO text tables are meant"},
    "table": {"help": "name of the source table"},
    "delimiter": {
        "nargs": "?",
        "default": ",",
        "help": "field delimiter; a comma by default",
    },
    "folder": {"help": "folder of the export, the pieces or the retired files"},
    "profile": {"choices": PROFILES, "help": "what to find out"},
    "--gate": {
        "choices": [gate.value for gate in migrate.Gate],
        "default": migrate.Gate.STRICT,
        "help": "what must agree for the target to be kept; strict by default",
    },
    "--partition-by": {
        "nargs": "*",
        "metavar": "KEY",
        "help": "other keys than the source's",
    },
    "--own-reader": {
        "action": "store_true",
        "help": "decode the table by the reader it declares",
    },
    "--max-bytes": {
        "type": int,
        "default": 2**28,
        "help": "size above which a file is cut",
    },
    "--pattern": {
        "action": "store_true",
        "help": "take the delimiter as a regular expression",
    },
    "--fail-fast": {
        "action": "store_true",
        "help": "stop at a bad line without counting the rest",
    },
    "--through-catalog": {
        "action": "store_true",
        "help": "read the tables as the catalog does",
    },
    "--rows-per-file": {
        "type": int,
        "required": True,
        "help": "most rows that a file may hold",
    },
    "--report": {
        "metavar": "FOLDER",
        "help": "new folder for the report; else in the shared one",
    },
}


class Result(NamedTuple):
    """A command's report and the SQL predicate that identifies its failing rows."""

    report: DataFrame
    is_wrong: str = "false"


class Commands:
    """CLI subcommands bound to a session and parsed arguments. Docstrings double as help text."""

    def __init__(self, spark: SparkSession, arguments: Namespace):
        self.spark = spark
        self.arguments = arguments

    def table(self) -> Result:
        """Migrate a table using the catalog's read semantics."""
        migration = migrate.migrate_table(
            self.spark,
            *self._place(),
            gate=self.arguments.gate,
            partition_by=self.arguments.partition_by,
            own_reader=self.arguments.own_reader,
        )
        losses = migration.losses._asdict() if migration.losses else {}
        loss_columns = {
            f"{name}_values": F.lit(count) for name, count in losses.items()
        }
        return Result(migration.report().withColumns(loss_columns))

    def files(self) -> Result:
        """Migrate a folder of LZO files using a table's schema. A malformed line fails the job."""
        migration = migrate.migrate_files(
            self.spark,
            self.arguments.source,
            *self._place(),
            self.arguments.delimiter,
            is_pattern=self.arguments.pattern,
            fail_fast=self.arguments.fail_fast,
            gate=self.arguments.gate,
        )
        return Result(migration.report())

    def quarantine(self) -> Result:
        """Migrate the valid lines of a text table and quarantine the malformed ones."""
        source = self._source()
        require_flat_text(source)
        lines = LzoFolder(self.spark, source.location).lines()
        _, stats = quarantine.migrate_with_quarantine(
            lines, source, self.arguments.destination
        )
        counts = [(stats.good_rows, stats.bad_lines)]
        return Result(
            local_frame(self.spark, counts, "target_rows bigint, bad_lines bigint")
        )

    def load(self) -> Result:
        """Incrementally load new LZO files from a folder, quarantining malformed lines."""
        target = GrowingTarget(self.spark, self._source(), self.arguments.destination)
        load_stats = map(astuple, target.load_folder(self.arguments.source))
        schema = "new_files bigint, new_rows bigint, bad_lines bigint"
        return Result(local_frame(self.spark, load_stats, schema))

    def resume(self) -> Result:
        """Migrate a partitioned table in batches, resuming where a previous run stopped."""
        return Result(resume.migrate_resumably(self.spark, *self._place()))

    def warehouse(self) -> Result:
        """Migrate every LZO text table in the given databases to <destination>/<database>."""
        report = warehouse.migrate_warehouse(
            self.spark,
            warehouse.list_tables(self.spark, self.arguments.databases),
            self.arguments.destination,
            through_catalog=self.arguments.through_catalog,
            gate=self.arguments.gate,
        )
        return Result(
            report, is_wrong="status NOT IN ('migrated', 'no_input', 'skipped')"
        )

    def verify(self) -> Result:
        """Compare a table with its migrated copy, partition by partition."""
        target = self._target()
        target_df = read_table(self.spark, target)
        comparison_df = compare_digests(
            self._source_rows(), target_df, target.partition_keys
        )
        return Result(comparison_df, is_wrong="NOT matches")

    def repair(self) -> Result:
        """Rewrite the partitions of a migrated copy that differ from the source table."""
        return _with_retired_paths(
            *repair.repair_partitions(self._source_rows(), self._target())
        )

    def compact(self) -> Result:
        """Compact the small files of a table's migrated copy."""
        rows_per_file = self.arguments.rows_per_file
        return _with_retired_paths(
            *compact.compact_table(self.spark, self._target(), rows_per_file)
        )

    def replace(self) -> Result:
        """Migrate a table again, replacing its existing copy."""
        revision = cutover.replace_target(self.spark, *self._name())
        target_df = read_table(self.spark, self._target())
        return _with_retired_paths(
            target_df.selectExpr("count(*) AS target_rows"), revision
        )

    def cutover(self) -> Result:
        """Rename a verified copy to the source table's name, keeping the source as <table>_legacy."""
        switched = cutover.cut_over(self.spark, *self._name())
        return Result(local_frame(self.spark, [[switched]], "switched boolean"))

    def revert(self) -> Result:
        """Roll back a cutover, restoring the original names of the table and its copy."""
        reverted = cutover.revert_cut_over(self.spark, *self._name())
        return Result(local_frame(self.spark, [[reverted]], "reverted boolean"))

    def retire(self) -> Result:
        """Move a table's fully migrated source files to an archive folder."""
        return Result(
            retire.archive_source_files(
                self.spark, self.arguments.folder, *self._name()
            )
        )

    def restore(self) -> Result:
        """Write a table back as LZO text in <table>_lzo and list rows that cannot be serialized."""
        restored = restore.restore_text_table(
            self.spark, *self._place(), self.arguments.delimiter
        )
        return Result(restored.quarantine)

    def split(self) -> Result:
        """Copy LZO files to a new folder, splitting large files into smaller parts."""
        folders = self.arguments.source, self.arguments.folder
        return Result(
            split.split_large_files(self.spark, *folders, self.arguments.max_bytes)
        )

    def deliveries(self) -> Result:
        """List all files in a folder's subfolders and export the lines of the valid ones."""
        folders = self.arguments.source, self.arguments.folder
        result = deliveries.export_deliveries(self.spark, *folders)
        return Result(result.files, is_wrong="status = 'unreadable'")

    def audit(self) -> Result:
        """Decompress every LZO file under a folder and report the corrupt ones."""
        listing = audit.list_lzo_files(self.spark, self.arguments.source)
        return Result(
            audit.audit_lzo_files(listing, self.arguments.source), "status != 'sound'"
        )

    def export(self) -> Result:
        """Export the LZO text tables in the given databases for profiling, and checksum them."""
        tables = warehouse.list_tables(self.spark, self.arguments.databases)
        skip_reasons = {
            t.full_name: reason
            for t in tables
            if (reason := export.get_unsupported_reason(self.spark, t))
        }
        supported_tables = [
            table for table in tables if table.full_name not in skip_reasons
        ]
        exported = export.export_warehouse(
            self.spark, supported_tables, self.arguments.folder
        )
        skipped_df = local_frame(
            self.spark, skip_reasons.items(), "table_name string, left_out string"
        )
        checksums_df = line_profiles.raw_checksums(exported)
        report = checksums_df.unionByName(skipped_df, allowMissingColumns=True)
        return Result(report, is_wrong=f"left_out != '{export.NOT_TEXT_REASON}'")

    def profile(self) -> Result:
        """Profile an export to identify potential migration issues."""
        exported = read_warehouse(self.spark, self.arguments.folder)
        return Result(PROFILES[self.arguments.profile](exported))

    def _name(self) -> tuple[str, str]:
        return self.arguments.database, self.arguments.table

    def _place(self) -> tuple[str, str, str]:
        return self.arguments.destination, *self._name()

    def _source(self) -> TableDefinition:
        return describe_table(self.spark, *self._name())

    def _source_rows(self) -> DataFrame:
        return read_table(self.spark, self._source())

    def _target(self) -> TableDefinition:
        name = self.arguments.table + TARGET_SUFFIX
        return describe_table(self.spark, self.arguments.database, name)


def _with_retired_paths(report: DataFrame, revision: Revision) -> Result:
    """Append a row to the report for each ``retired`` path, where replaced files are archived."""
    retired_df = local_frame(
        report.sparkSession, zip(revision.retired), "retired string"
    )
    return Result(report.unionByName(retired_df, allowMissingColumns=True))


_USAGE: dict[Callable[[Commands], Result], str] = {
    Commands.table: "destination database table --gate --partition-by --own-reader",
    Commands.files: "source destination database table delimiter --pattern --fail-fast --gate",
    Commands.quarantine: "destination database table",
    Commands.load: "source destination database table",
    Commands.resume: "destination database table",
    Commands.warehouse: "destination databases --through-catalog --gate",
    Commands.verify: "database table",
    Commands.repair: "database table",
    Commands.compact: "database table --rows-per-file",
    Commands.replace: "database table",
    Commands.cutover: "database table",
    Commands.revert: "database table",
    Commands.retire: "folder database table",
    Commands.restore: "destination database table delimiter",
    Commands.split: "source folder --max-bytes",
    Commands.deliveries: "source folder",
    Commands.audit: "source",
    Commands.export: "folder databases",
    Commands.profile: "folder profile",
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, exiting on invalid input before a Spark session is started."""
    parser = ArgumentParser("tableferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, usage in _USAGE.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in [*usage.split(), "--report"]:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser.parse_args(argv)


def run(spark: SparkSession, arguments: Namespace) -> int:
    """Run a parsed command, save and preview its report, and return the exit status."""
    try:
        # Validate the report path first, so a long job does not finish unable to save its report.
        report_path = arguments.report or storage.new_scratch_path(spark, "report")
        storage.require_path_absent(spark, report_path)
        result = arguments.command(Commands(spark, arguments))
    except MigrationError as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    result.report.write.parquet(report_path)
    report = read_parquet(spark, report_path, result.report.schema)
    report.orderBy(F.expr(result.is_wrong).desc()).show(PRINTED_ROWS, truncate=False)
    row_count, failure_count = report.selectExpr(
        "count(*)", f"count_if({result.is_wrong})"
    ).first()
    print(
        f"All {row_count} row(s) of the report are in {report_path}; {failure_count} show something wrong."
    )
    return 1 if failure_count else 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    with SparkSession.builder.getOrCreate() as spark:
        return run(spark, arguments)
