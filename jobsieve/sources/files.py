"""Metadata operations (listing, renaming, small-file I/O) on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this directory that match a glob pattern."""
        statuses = self._file_system.globStatus(
            self._java_class("Path")(f"{escaped(self.path)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in statuses or [])

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme, which resolves identically in any process."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Write the file non-atomically. Use only for paths that are not yet visible to readers."""
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write the file atomically by renaming a temporary file into place."""
        parent, _ = self.path.rsplit("/", 1)
        temp_file = Location(self.spark, f"{parent}/_draft-{uuid.uuid4().hex}")
        temp_file.write_bytes(text.encode())
        temp_file.move_to(self, replace)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location, replace: bool = False) -> None:
        """Rename to `target`, whose parent must exist. Raise `FileExistsError` on conflict unless `replace` is set."""
        if not target.exists():
            if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
                error_type = FileExistsError if target.exists() else OSError
                raise error_type(f"cannot move {self.path} to {target.path}")
        elif replace:
            self._replace(target)
        else:
            raise FileExistsError(target.path)

    @contextmanager
    def staging(self) -> Iterator[OwnedDirectory]:
        """Yield a temporary hidden subdirectory for staging output that is moved into place once complete."""
        staging_dir = OwnedDirectory(self, "_staging")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def _replace(self, target: Location) -> None:
        rename_enum = self._java_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_system = self._file_system
        context = self._java_class("FileContext").getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(self._hadoop_path, target._hadoop_path, options)

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _hadoop_path(self):
        return self._java_class("Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedDirectory(Location):
    """A uniquely named directory created by this process. These are the only directories it ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def become(self, target: Location) -> None:
        """Atomically rename to an unused path. If writers race, all but one get `FileExistsError`."""
        self.move_to(target)
        # If another writer created the target in the meantime, Hadoop nests this directory inside it.
        nested_dir = target / self.path.rpartition("/")[2]
        if nested_dir.exists():
            nested_dir.move_to(self)
            raise FileExistsError(target.path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def escaped(path: str) -> str:
    """Escape glob metacharacters so that the path matches only itself."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.schema(schema).option("maxFileAge", "365000d")
