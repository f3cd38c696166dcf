"""Directory listing and small text file I/O on any file system available to the Spark session."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """A wrapper around the session's Hadoop file systems. An instance can delete only directories it created."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._claimed: set[str] = set()

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def claim_folder(self, path: str) -> None:
        """Create a new directory owned by this instance, which ``release_folder`` can later delete."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._claimed.add(self.qualified(path))

    def release_folder(self, path: str) -> bool:
        """Delete a directory owned by this instance. For any other path, do nothing and return False."""
        qualified_path = self.qualified(path)
        if qualified_path not in self._claimed:
            return False
        self._claimed.remove(qualified_path)
        fs, hadoop_path = self._locate(qualified_path)
        return fs.delete(hadoop_path, True)

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def children(self, path: str) -> list[str]:
        """List a directory's non-hidden entries sorted by name, or the file itself if ``path`` is a file."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        entries = (status.getPath().toString() for status in fs.listStatus(hadoop_path))
        return sorted(
            entry
            for entry in entries
            if not entry.rpartition("/")[2].startswith(("_", "."))
        )

    @contextmanager
    def lines(self, path: str) -> Iterator[Iterator[str]]:
        """Open a UTF-8 file and yield a lazy iterator over its lines."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as input_stream:
            stream_reader = self._class("java.io.InputStreamReader")(
                input_stream, "UTF-8"
            )
            with closing(
                self._class("java.io.BufferedReader")(stream_reader)
            ) as reader:
                yield iter(reader.readLine, None)

    def write(self, path: str, text: str) -> None:
        """Create or overwrite a file with ``text``."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as output:
            output.write(text.encode())

    def replace(self, path: str, source_path: str) -> None:
        """Atomically rename the fully written ``source_path`` to ``path``, overwriting any existing file."""
        (fs, target), source = self._locate(path), self._path(source_path)
        # Some file systems require an explicit OVERWRITE option to rename onto an existing file.
        if not fs.rename(source, target):
            rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._class("org.apache.hadoop.fs.FileContext").getFileContext(
                fs.getUri(), self._settings
            )
            context.rename(source, target, options)

    def publish(self, path: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            return False
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as output:
            output.write(text.encode())
        return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
