"""Utilities for directories and small files on any file system that Spark can access."""

import re
import uuid
from contextlib import closing

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._fs = self._new_path(self.uri).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _locate(self, name: str):
        return self._new_path(self.path(name))

    def full_uri(self, name: str = "") -> str:
        """Return the fully qualified URI, for code that does not know the session's default file system."""
        return self._fs.makeQualified(self._locate(name)).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List the entries in a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        ]

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_bytes(self, name: str) -> bytes:
        with closing(self._fs.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically; fails if it already exists."""
        temp_name = f"{name}.draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._locate(temp_name), False)) as stream:
            stream.write(content)
        self.rename(temp_name, name)

    def copy_from(self, source: str, name: str) -> None:
        """Copy a file or directory of any size from any file system to a new name."""
        src = self._new_path(source)
        dst = self._locate(name)
        conf = self._fs.getConf()
        self._hadoop.FileUtil.copy(
            src.getFileSystem(conf), src, self._fs, dst, False, False, conf
        )

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory; fails if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(
                f"cannot move {self.path(name)} to {self.path(new_name)}"
            )

    def remove(self, name: str) -> None:
        """Delete a file or subdirectory recursively. Use only on paths that the caller created in this run."""
        self._fs.delete(self._locate(name), True)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read one small file, such as a tokenizer's definition."""
    parent, _, name = path.rpartition("/")
    return Folder(spark, parent or ".").read_bytes(name)


def get_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a `Folder.full_uri`, so tasks can write files and read byte ranges."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def append_files(
    spark: SparkSession, writer: DataFrameWriter, path: str, part: str | None = None
) -> None:
    """Append files to a directory without modifying existing files.

    With `part`, files go to a subdirectory of that name and the call is idempotent, so it can be retried after a
    failure at any point: files are written to a hidden staging directory, a commit marker records the completed
    staging directory, and only that directory is moved into place.
    """
    if part is None:
        writer.mode("append").save(path)
        return
    folder = Folder(spark, path)
    commit_marker = f"_receipts/{part}"
    if not folder.exists(commit_marker):
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        writer.save(folder.path(staging_dir))
        folder.write_bytes(commit_marker, staging_dir.encode())
    staging_dir = folder.read_bytes(commit_marker).decode()
    if folder.exists(staging_dir) and not folder.exists(part):
        folder.rename(staging_dir, part)
    # Directory renames are not atomic on object stores, so an interrupted move may have left files in staging.
    for name in set(folder.names(staging_dir)) - set(folder.names(part)):
        folder.rename(f"{staging_dir}/{name}", f"{part}/{name}")


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    streaming: bool = False,
    file_format: str = "parquet",
    batch_limit: int | None = None,
) -> DataFrame:
    """Read a directory recursively with an explicit schema, as a batch or streaming DataFrame.

    A stream reads at most `batch_limit` new files per micro-batch, oldest first.
    """
    reader = spark.readStream if streaming else spark.read
    if batch_limit is not None:
        reader.option("maxFilesPerTrigger", batch_limit)
    return (
        reader.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
