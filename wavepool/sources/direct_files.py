"""Direct file I/O from tasks, for what Spark's readers and writers lack: byte ranges and per-file schemas.

Requires a file system that PyArrow supports, such as a shared mount, HDFS or an object store. Every
caller of this module has a Spark-only fallback for other storage.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from wavepool.sources import filesystem


def is_pyarrow_accessible(spark: SparkSession, path: str) -> bool:
    """Return whether PyArrow supports the path's file system and has permission to access it."""
    uri = filesystem.qualify_path(spark, path)
    try:
        fs, fs_path = _resolve_filesystem(uri)
        fs.get_file_info(fs_path)
    except (pa.ArrowException, OSError):
        return False
    return True


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _resolve_filesystem(uri)
    return fs.open_input_file(fs_path)


def write_parquet(table: pa.Table, dir_uri: str, file_name: str) -> None:
    """Write a Parquet file atomically via a temporary file and rename, so task retries are safe."""
    fs, fs_path = _resolve_filesystem(dir_uri)
    fs.create_dir(fs_path)
    temp_path = f"{fs_path}/.{uuid.uuid4().hex}"
    pq.write_table(table, temp_path, filesystem=fs)
    fs.move(temp_path, f"{fs_path}/{file_name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@"))
