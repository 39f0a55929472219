"""File system helpers for small control files and working folders on shared cluster storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from tallyard.session import is_local

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder for working data that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may do without that setting.
    """
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyard-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/tallyard/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary work folder and delete only that folder on exit."""
    folder = Folder(spark, new_work_folder(spark, purpose))
    scratch_path = folder._hadoop_path(folder.path)
    folder._files.mkdirs(scratch_path)
    try:
        yield folder.path
    finally:
        folder._files.delete(scratch_path, True)


@dataclass(frozen=True)
class Folder:
    """Access to small control files under ``path`` through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists."""
        return self._files.exists(self._entry(name))

    def uri(self) -> str:
        """Return the fully qualified URI.

        The catalog would resolve a relative path against its own location.
        """
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern, in order."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        target_path = self._entry(name)
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def publish_csv(self, name: str, parts_folder: Folder) -> None:
        """Concatenate CSV part files under one header and publish them atomically as ``name``.

        The bytes are streamed from file to file; nothing is parsed or held in memory.
        """
        is_local_fs = self._files.getUri().getScheme() == "file"
        # Avoid a checksum file: it would go stale after a spreadsheet edit and fail every read.
        fs = self._files.getRawFileSystem() if is_local_fs else self._files
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        target_path = self._entry(name)
        with closing(fs.create(temp_path)) as output_stream:
            for index, part_name in enumerate(
                sorted(parts_folder.names("part-*"), key=len)
            ):
                with closing(
                    parts_folder._files.open(parts_folder._entry(part_name))
                ) as input_stream:
                    if index:
                        input_stream.readLine()
                    input_stream.transferTo(output_stream)
        if not fs.rename(temp_path, target_path):
            self._rename_over(temp_path, target_path)

    def _rename_over(self, source_path, target_path) -> None:
        """Rename with overwrite, since a plain rename on HDFS and similar fails if the target exists."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(source_path, target_path, options)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []
