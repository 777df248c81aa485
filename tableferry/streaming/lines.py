"""Streaming jobs that migrate text lines and maintain their checksums.

There is no watermark: late lines must never be dropped, and neither job keeps per-line state that
would need one. Lines that arrive before their file is listed are buffered alongside the job's
output and processed in the first batch after the file appears in the listing.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry import storage
from tableferry.functions.equality import wrapping_sum
from tableferry.operators.checksums import raw_checksum
from tableferry.operators.joins import join_lookup
from tableferry.plans.incremental import GrowingTarget
from tableferry.sinks.batches import SnapshotStore
from tableferry.sources.catalog import TableDefinition
from tableferry.sources.warehouse import Warehouse
from tableferry.streaming.runs import start_foreach_batch

log = logging.getLogger(__name__)

LATE_AFTER_HOURS = 24
PENDING_LINES_DIR = "_waiting"


class _PendingLineStore:
    """Buffers the lines whose files are not listed yet, with a snapshot after each batch."""

    def __init__(self, lines: DataFrame, warehouse: Warehouse, folder: str):
        folder = storage.join(folder, PENDING_LINES_DIR)
        self._held = SnapshotStore(lines.sparkSession, folder, lines.schema)
        self._warehouse = warehouse

    def admit(self, batch_df: DataFrame, batch_id: int) -> Warehouse:
        """Return the warehouse with the new and buffered lines whose files are listed.

        The remaining lines are persisted first, so a replayed batch is split the same way.
        """
        lines = batch_df.unionByName(self._held.latest(before=batch_id))
        warehouse = self._warehouse.with_lines(lines)
        if not self._held.has(batch_id):
            listed_files_df = warehouse.files.select("file_id")
            unmatched_df = join_lookup(
                lines, listed_files_df, "file_id", warehouse.file_count, "anti"
            )
            self._held.replace(unmatched_df, batch_id)
        pending_files_df = self._held.latest().select("file_id").distinct()
        if not (pending_count := pending_files_df.count()):
            return warehouse
        log.warning(
            "The lines of %d unlisted file(s) wait in %s",
            pending_count,
            self._held.folder,
        )
        return warehouse.with_lines(
            join_lookup(lines, pending_files_df, "file_id", pending_count, "anti")
        )


def stream_migrate_files(
    lines: DataFrame,
    warehouse: Warehouse,
    source: TableDefinition,
    destination: str,
    *,
    database: str | None = None,
    interval: str | None = None,
) -> tuple[StreamingQuery, GrowingTarget]:
    """Append the valid data lines of ``source`` to its target table exactly once.

    Rows keep their ``file_id`` and ``line_no``, and invalid lines go to the target's quarantine.
    Each micro-batch is committed as one load, so replayed batches are detected and skipped. The
    target is registered in ``database``, which defaults to the source's database.
    """
    lineage_schema = lines.drop("line_text").schema
    definition = replace(source, database=database or source.database)
    target = GrowingTarget(lines.sparkSession, definition, destination, lineage_schema)
    pending_store = _PendingLineStore(lines, warehouse, target.table.location)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not target.batches.has(batch_id):
            target.append(
                batch_id, pending_store.admit(batch_df, batch_id).table_lines(source)
            )

    return (
        start_foreach_batch(lines, append_batch, target.table.location, interval),
        target,
    )


def stream_raw_checksums(
    lines: DataFrame, warehouse: Warehouse, folder: str, interval: str | None = None
) -> tuple[StreamingQuery, SnapshotStore]:
    """Maintain ``line_count``, ``late_lines`` and ``hash_sum`` per table and day in ``folder``.

    A line counts toward the day its file was written, however late it arrives. The totals are
    versioned by the ID of the last batch they include, so no batch is counted twice.
    """
    totals = SnapshotStore(
        lines.sparkSession,
        folder,
        "table_name string, written_on date, line_count bigint, late_lines bigint, hash_sum bigint",
    )
    pending_store = _PendingLineStore(lines, warehouse, folder)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        if totals.has(batch_id):
            return
        enriched_df = pending_store.admit(batch_df, batch_id).data_lines(
            "table_name",
            "pattern",
            "date(written_at) AS written_on",
            f"arrived_at > written_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
        )
        batch_totals_df = raw_checksum(
            enriched_df, "pattern", ["table_name", "written_on", "is_late"]
        ).selectExpr("* EXCEPT (is_late)", "if(is_late, line_count, 0) AS late_lines")
        updated_totals_df = (
            batch_totals_df.unionByName(totals.latest())
            .groupBy("table_name", "written_on")
            .agg(
                F.expr("sum(line_count) AS line_count"),
                F.expr("sum(late_lines) AS late_lines"),
                F.expr(f"{wrapping_sum('hash_sum', 64)} AS hash_sum"),
            )
        )
        totals.replace(updated_totals_df, batch_id)

    return start_foreach_batch(lines, update_totals, folder, interval), totals
