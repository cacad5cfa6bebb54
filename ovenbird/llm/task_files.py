"""Direct binary file I/O from Spark tasks, on any file system supported by both Spark and Arrow."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from ovenbird.sources import files


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its qualified path. Fail if it exists, to avoid overwriting earlier output."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    output_dir = files.qualify_path(spark, path)
    fs, fs_path = _resolve_filesystem(output_dir)
    fs.create_dir(fs_path)
    return output_dir


def list_files(spark: SparkSession, base_dir: str, pattern: str) -> DataFrame:
    """Return the ``path`` and relative ``name`` of each file under ``base_dir`` that matches the glob ``pattern``."""
    files_df = spark.read.load(
        str(base_dir), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(
        "path",
        substr("path", lit(len(files.qualify_path(spark, base_dir)) + 2)).alias("name"),
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def publish_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and move the file to ``path`` on success.

    A failed task leaves at most a hidden temporary file, and a retried task writes the same bytes to the same path.
    """
    fs, fs_path = _resolve_filesystem(path)
    parent_dir, _, filename = fs_path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
