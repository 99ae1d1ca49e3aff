"""File system utilities. Single operations use the session's Hadoop client; bulk operations run in Spark tasks."""

import posixpath
import re
import uuid
from collections.abc import Callable

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

# By default, a file stream silently skips files more than a week older than the latest file it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_QUALIFIED_PATH = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)


class FileSystem:
    """Metadata operations on the file system containing ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return ``path`` with its scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        self.rename(temp_path, path)

    def rename(self, source: str, destination: str) -> None:
        """Rename a file or folder. If the destination exists, keep the source and raise ``FileExistsError``."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise (
                FileExistsError(destination)
                if self.exists(destination)
                else OSError(f"cannot move {source}")
            )
        # If the destination folder was created after the check, Hadoop moves the source into it. Roll that back.
        nested_path = f"{destination}/{posixpath.basename(source)}"
        if self.exists(nested_path):
            self._fs.rename(self._path(nested_path), self._path(source))
            raise FileExistsError(destination)

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named folder under ``parent``."""
        return OwnFolder(self, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")


class OwnFolder:
    """A uniquely named folder owned by this process. The library never deletes any other kind of path."""

    def __init__(self, filesystem: FileSystem, path: str):
        self.path = path
        self._fs = filesystem._fs
        self._handle = filesystem._path(path)
        self._fs.mkdirs(self._handle)

    def remove(self) -> None:
        self._fs.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._handle)


def write_files(files_df: DataFrame) -> None:
    """Atomically write each row's ``content`` to its fully qualified ``path``.

    An existing file with identical content is skipped, so tasks can be retried. Different content raises an error.
    """

    def write_file(resolve_path, row):
        fs, path = resolve_path(row["path"])
        content = row["content"].encode()
        if fs.get_file_info(path).is_file:
            with fs.open_input_file(path) as existing_file:
                if existing_file.read() != content:
                    raise FileExistsError(row["path"])
            return
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        fs.move(temp_path, path)

    _for_each_file(files_df.select("path", "content"), write_file)


def move_files(moves_df: DataFrame) -> None:
    """Move each row's fully qualified ``source`` to its ``destination`` without overwriting existing files.

    A missing source is treated as already moved, so tasks and entire runs can be retried.
    """

    def move_file(resolve_path, row):
        fs, source = resolve_path(row["source"])
        _, destination = resolve_path(row["destination"])
        if not fs.get_file_info(source).is_file:
            return
        if fs.get_file_info(destination).is_file:
            raise FileExistsError(row["destination"])
        fs.create_dir(posixpath.dirname(destination))
        fs.move(source, destination)

    _for_each_file(moves_df.select("source", "destination"), move_file)


def _for_each_file(df: DataFrame, action: Callable) -> None:
    """Call ``action(resolve_path, row)`` in Spark tasks. Both functions are closures, so executors only need Arrow."""

    def process_partition(batches):
        clients = {}

        def resolve_path(qualified_path):
            scheme, authority, path = _QUALIFIED_PATH.fullmatch(qualified_path).groups(
                ""
            )
            root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            if root_uri not in clients:
                clients[root_uri] = arrow_fs.FileSystem.from_uri(root_uri)
            fs, base_path = clients[root_uri]
            return fs, base_path.rstrip("/") + path

        for batch in batches:
            for row in batch.to_pylist():
                action(resolve_path, row)
            yield batch.slice(0, 0)

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    result_df = df.repartition(num_partitions, df.columns[0]).mapInArrow(
        process_partition, df.schema
    )
    result_df.write.format("noop").mode("append").save()
