"""Verified migration of LZO text tables to Snappy Parquet, on Apache Spark.

Exports the table and file migrations and their main steps. See the README for the other jobs.
"""

from tableferry.errors import MigrationError
from tableferry.operators.checksums import row_checksums, table_checksum
from tableferry.operators.verify import verify_tables, verify_tables_strict
from tableferry.plans.migrate import Gate, Migration, migrate_files, migrate_table
from tableferry.sinks.publish import publish_external, publish_like
from tableferry.sources.catalog import describe_table
from tableferry.sources.lzo import scan_lzo_text
from tableferry.sources.tables import scan_table

__all__ = [
    "Gate",
    "Migration",
    "MigrationError",
    "describe_table",
    "migrate_files",
    "migrate_table",
    "publish_external",
    "publish_like",
    "row_checksums",
    "scan_lzo_text",
    "scan_table",
    "table_checksum",
    "verify_tables",
    "verify_tables_strict",
]
