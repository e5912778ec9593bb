"""Folder utilities for any Hadoop file system, and scratch space in the cluster's shared folder."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Compression codec for stored tables and scratch files.
COMPRESSION = "zstd"

_log = logging.getLogger(__name__)
_scoped_scratch_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "short_lived", default=None
)


class Folder:
    """File system operations that jobs need in addition to Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._context = spark.sparkContext
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(str(path))
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for code that does not know the default file system."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self, name: str | None = None) -> bool:
        """Return whether the folder exists, or its entry ``name`` if given."""
        return self._files.exists(
            self._root if name is None else self._path(self._root, name)
        )

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under the entry ``name``."""
        return self._files.getContentSummary(self._path(self._root, name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        self.create(name, content.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._draft(content)
        target = self._path(self._root, name)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was created by another writer")

    def update_text(self, name: str, content: str) -> None:
        """Atomically create or overwrite the file ``name``."""
        self.update_from(name, self._draft(content.encode()).toString())

    def update_from(self, name: str, source_path: str) -> None:
        """Like :meth:`update_text`, but by renaming ``source_path`` on the same file system."""
        hadoop = self._context._jvm.org.apache.hadoop.fs
        rename_options = self._context._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        self._files.mkdirs(self._root)
        file_context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(
            self._path(source_path), self._path(self._root, name), rename_options
        )

    def _draft(self, content: bytes) -> JavaObject:
        temp_path = self._path(self._root, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path


class OwnedFolder(Folder):
    """A uniquely named folder owned by this run. Only owned folders are ever deleted."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.path = prefix + uuid.uuid4().hex[:16]
        super().__init__(spark, self.path)

    def discard(self, name: str | None = None) -> None:
        """Delete the folder, or only the entry ``name`` that this run wrote into it."""
        self._files.delete(self._path(self._root, name) if name else self._root, True)


class ScratchFolder(OwnedFolder):
    """Scratch space in the shared folder, deleted when the application that created it exits."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, _get_folder_prefix(spark, "scratch"))
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
        if (scoped_folders := _scoped_scratch_folders.get()) is not None:
            scoped_folders.append(self)

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        writer = rows.write.mode("append").partitionBy(*partition_by)
        writer.parquet(self.path, compression=COMPRESSION)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path)

    def discard(self, name: str | None = None) -> None:
        super().discard(name)
        if not name:
            self._files.cancelDeleteOnExit(self._root)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return a job's output path: ``output`` if given, else a new path in the shared folder."""
    if output is not None:
        return str(output).rstrip("/")
    folder = OwnedFolder(spark, _get_folder_prefix(spark, job)).path
    _log.info("%s writes to %s", job, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they are computed only once.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so a small result is broadcast and a large one is not.
    """
    return ScratchFolder(rows.sparkSession).store(rows)


class RollingCheckpoint:
    """A checkpoint of a loop's latest result. Storing a new result deletes the previous one."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`; ``rows`` may depend on the checkpoint being replaced."""
        folder = ScratchFolder(rows.sparkSession)
        checkpointed_df = folder.store(rows)
        self.discard()
        self._folder = folder
        return checkpointed_df

    def discard(self) -> None:
        if self._folder is not None:
            self._folder.discard()
            self._folder = None


@contextmanager
def materialization_scope() -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit, so streams do not accumulate it."""
    scoped_folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate results."""
    folder = ScratchFolder(spark)
    with materialization_scope():
        return folder.store(compute())


def _get_folder_prefix(spark: SparkSession, purpose: str) -> str:
    return f"{shared_folder(spark)}/wardlens/{purpose}-"
