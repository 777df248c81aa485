"""Cluster file system utilities. This is the only module that deletes files.

Deleting and overwriting require an ``OwnFolder``, which a run can only obtain by creating a
folder that did not already exist. A path that is merely passed as an argument is never deleted.
"""

from __future__ import annotations

import copy
import re
import tempfile
import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from tableferry.errors import RefusedError

_CLAIM_FILE = "_CLAIMED"


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, as PySpark has no file API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_scala_seq(spark: SparkSession, array):
    """Wrap a Java array as a Scala sequence to process it without a Py4J call per element."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def get_hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Return a value from the cluster's Hadoop configuration."""
    return spark._jsc.hadoopConfiguration().get(name)


def join(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may have a trailing slash."""
    return "/".join([folder.rstrip("/"), *names])


def unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so that equivalent paths compare equal."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_within(path: str, folder: str) -> bool:
    """Return whether a qualified path is ``folder`` or one of its descendants."""
    return join(path, "").startswith(join(folder, ""))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``RefusedError`` if a file or folder exists at ``path``."""
    if exists(spark, path):
        raise RefusedError(f"folder {path} already exists")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat paths as globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class GlobListing:
    """The paths under a folder that match a glob pattern, fetched lazily from the JVM."""

    def __init__(self, spark: SparkSession, folder: str, *pattern: str):
        file_system, hadoop_path = _locate(spark, join(escape_glob(folder), *pattern))
        self._spark = spark
        self._matches = file_system.globStatus(hadoop_path) or []

    def __len__(self) -> int:
        return len(self._matches)

    @cached_property
    def paths(self) -> list[str]:
        """The qualified paths of the matching files and folders."""
        if not self._matches:
            return []
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._matches
        )
        # Concatenate the paths in the JVM to fetch them in a single Py4J call.
        return to_scala_seq(self._spark, paths).mkString("\0").split("\0")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if the file already exists."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    file_system, hadoop_path = _locate(spark, path)
    _, new_hadoop_path = _locate(spark, new_path)
    require_path_absent(spark, new_path)
    file_system.mkdirs(new_hadoop_path.getParent())
    if not file_system.rename(hadoop_path, new_hadoop_path):
        raise OSError(f"could not rename {path} to {new_path}")


class OwnFolder:
    """A folder that this run created and may therefore overwrite or delete.

    When used as a context manager, the folder is deleted if the block raises.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Create the folder. If two runs race, only one can create the ownership marker file."""
        require_path_absent(spark, path)
        write_text_file(
            spark, join(path, _CLAIM_FILE), spark.sparkContext.applicationId
        )
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._held = True

    def __enter__(self) -> OwnFolder:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            self.remove()

    def is_empty(self) -> bool:
        """Return whether the folder contains only the ownership marker file."""
        return GlobListing(self.spark, self.path, "*").paths == [
            join(self.path, _CLAIM_FILE)
        ]

    def holds(self, path: str) -> bool:
        """Return whether this run owns the qualified ``path`` and may delete it."""
        return self._held and is_within(path, self.path)

    def remove_part(self, path: str) -> None:
        """Delete a file or subfolder of this folder."""
        if not self.holds(qualify_path(self.spark, path)):
            raise RefusedError(f"{path} was not made by this run")
        file_system, hadoop_path = _locate(self.spark, path)
        if not file_system.delete(hadoop_path, True) and file_system.exists(
            hadoop_path
        ):
            raise OSError(f"could not delete {path}")

    def remove(self) -> None:
        """Delete the folder if it exists and release ownership, so later calls are no-ops."""
        if self._held:
            self.remove_part(self.path)
            self._held = False

    def move_to(self, new_path: str) -> None:
        """Rename the folder. The destination must not exist."""
        move(self.spark, self.path, new_path)
        self.path = qualify_path(self.spark, new_path)

    def move_part(self, path: str, new_path: str) -> OwnFolder:
        """Rename a file or subfolder of this folder and return an ``OwnFolder`` for its new path."""
        if not self.holds(qualify_path(self.spark, path)):
            raise RefusedError(f"{path} was not made by this run")
        child = copy.copy(self)
        child.path = path
        child.move_to(new_path)
        return child


def get_shared_folder(spark: SparkSession) -> str:
    """This application's part of ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RefusedError(
                "set spark.checkpoint.dir to a folder that the cluster shares"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tableferry-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared folder."""
    return join(get_shared_folder(spark), unique_name(prefix))
