"""Exceptions raised by migration jobs. Each is raised only after the job has cleaned up."""

from __future__ import annotations

from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tableferry.operators.checksums import Digest


class MigrationError(Exception):
    """Base class for all errors explicitly raised by this library."""


class RefusedError(MigrationError):
    """Continuing could damage a table or folder that this run did not create."""


class UnsupportedTableError(MigrationError):
    """The table's layout or data types require a different job."""


class NoInputError(MigrationError):
    """The source table does not exist, or its folder holds no data file."""


class DamagedInputError(MigrationError):
    """A data file is corrupt in a way that Spark's reader would silently ignore."""


class BadInputError(MigrationError):
    """A line does not match the table's schema. The message includes the field and its raw value."""


class BadLinesError(BadInputError):
    """A full scan of the input found malformed lines. Includes the statistics from that scan."""

    def __init__(
        self, line_count: int, bad_lines: int, raw_checksum: int | None, example: str
    ):
        super().__init__(
            f"{bad_lines} of {line_count} lines are bad, for example: {example}"
        )
        self.line_count = line_count
        self.bad_lines = bad_lines
        self.raw_checksum = raw_checksum


class MismatchError(MigrationError):
    """The data read back does not match the expected output."""

    def __init__(
        self,
        message: str,
        expected: Digest | None = None,
        found: Digest | None = None,
        raw_checksum: int | None = None,
    ):
        super().__init__(
            f"{message}: expected {expected}, found {found}" if expected else message
        )
        self.expected = expected
        self.found = found
        self.raw_checksum = raw_checksum
