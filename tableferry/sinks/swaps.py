"""Swap files in a live directory using journaled renames that any later run can recover.

New files are written to a hidden staging directory inside the target. A journal then records the
renames that move the old files out and the new files in. If the job fails, the renames are rolled
back; if the process crashes, ``recover_pending_swaps`` completes them. Concurrent jobs on the same
directory are not supported.

Replaced files are deleted if this run created them. All others are archived in the sibling
directory ``_<name>_retired``, where they are not visible to readers of the target.
"""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tableferry import storage
from tableferry.errors import RefusedError
from tableferry.storage import GlobListing, OwnFolder

log = logging.getLogger(__name__)

_SWAP_DIR = "_swap"
_JOURNAL_FILE = "_JOURNAL"


class Swap:
    """A file swap in ``folder``. As a context manager, commits on success, rolls back on error."""

    def __init__(
        self, spark: SparkSession, folder: str, own_folders: Sequence[OwnFolder] = ()
    ):
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        if GlobListing(spark, folder, f"{_SWAP_DIR}_*", _JOURNAL_FILE):
            raise RefusedError(
                f"an exchange of files in {folder} has to be finished first"
            )
        for stale_swap_dir in GlobListing(spark, folder, f"{_SWAP_DIR}_*").paths:
            archive_path(spark, stale_swap_dir, folder)
        self._own_folders = own_folders
        self._work = OwnFolder(
            spark, storage.join(self.folder, storage.unique_name(_SWAP_DIR))
        )
        self._renames: list[tuple[str, str]] = []
        self._taken_out: list[str] = []
        self.draft = OwnFolder(spark, storage.join(self._work.path, "new"))
        self.installed: list[OwnFolder] = []
        self.retired: list[str] = []

    def __enter__(self) -> Swap:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            self.undo()
        self._work.remove_part(storage.join(self._work.path, _JOURNAL_FILE))
        self._work.remove()
        for path in self.retired:
            log.warning(
                "Files that another run wrote were replaced, and are kept in %s", path
            )

    def exchange(
        self, old_paths: Sequence[str], new_paths: Sequence[str], context: Sequence = ()
    ) -> None:
        """Move ``old_paths`` out of the target directory and the staged ``new_paths`` into it.

        ``context`` is saved in the journal and passed to the recovery callback after a crash.
        """
        archive_dir = _new_archive_path(self.folder)
        moves_out = []
        for path in old_paths:
            is_owned = any(folder.holds(path) for folder in self._own_folders)
            backup_dir = (
                storage.join(self._work.path, "old") if is_owned else archive_dir
            )
            moves_out.append((path, backup_dir + path.removeprefix(self.folder)))
        moves_in = [
            (path, self.folder + path.removeprefix(self.draft.path))
            for path in new_paths
        ]
        journal = json.dumps({"out": moves_out, "in": moves_in, "subject": context})
        storage.write_text_file(
            self.spark, storage.join(self._work.path, _JOURNAL_FILE), journal + "\n"
        )

        self._renames, self._taken_out = moves_out + moves_in, [
            dst for _, dst in moves_out
        ]
        for src, dst in moves_out:
            storage.move(self.spark, src, dst)
        self.installed = [self.draft.move_part(src, dst) for src, dst in moves_in]
        self.retired = sorted(
            dst for _, dst in moves_out if storage.is_within(dst, archive_dir)
        )

    def undo(self) -> None:
        """Restore every file to its original path. Idempotent."""
        _apply_pending_renames(
            self.spark, [rename[::-1] for rename in reversed(self._renames)]
        )
        if any(
            storage.exists(self.spark, backup_path) for backup_path in self._taken_out
        ):
            raise OSError(
                f"could not put all files of {self.folder} back; see {self._work.path}"
            )
        self._renames, self.installed, self.retired = [], [], []


def recover_pending_swaps(
    spark: SparkSession,
    folder: str,
    on_recovered: Callable[[list], None] = lambda context: None,
) -> None:
    """Complete any interrupted swap in ``folder`` and call ``on_recovered`` with its context."""
    for journal_path in GlobListing(
        spark, folder, f"{_SWAP_DIR}_*", _JOURNAL_FILE
    ).paths:
        # A trailing newline marks the journal as complete. No rename starts before it is written.
        if (text := storage.read_text_file(spark, journal_path)).endswith("\n"):
            journal = json.loads(text)
            if all(
                storage.exists(spark, staged_path) for staged_path, _ in journal["in"]
            ):
                _apply_pending_renames(spark, journal["out"])
            _apply_pending_renames(spark, journal["in"])
            on_recovered(journal["subject"])
        archive_path(spark, posixpath.dirname(journal_path), folder)


def archive_path(spark: SparkSession, path: str, folder: str) -> None:
    """Move a path left in ``folder`` by an earlier run to the archive directory."""
    destination = _new_archive_path(storage.qualify_path(spark, folder))
    storage.move(spark, path, destination)
    log.warning("An earlier run left %s behind, which is now in %s", path, destination)


def list_visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of the non-hidden files and directories directly under ``folder``."""
    return GlobListing(spark, folder, "[!_.]*").paths


def _new_archive_path(folder: str) -> str:
    parent, name = posixpath.split(folder)
    return storage.join(parent, f"_{name}_retired", storage.unique_name("r"))


def _apply_pending_renames(
    spark: SparkSession, renames: Sequence[Sequence[str]]
) -> None:
    for src, dst in renames:
        if storage.exists(spark, src) and not storage.exists(spark, dst):
            storage.move(spark, src, dst)
