"""File and directory helpers that use the Hadoop FileSystem API to support any storage Spark can read."""

from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Maximum number of files to sample when estimating a table's size.
MAX_SAMPLED_FILES = 32


def subfolder_names(spark: SparkSession, parent: str, pattern: str = "*") -> list[str]:
    """List the entry names in ``parent`` that match a glob pattern, or an empty list if it does not exist."""
    path, fs = _get_path_and_filesystem(spark, parent)
    if not fs.exists(path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [entry.getPath().getName() for entry in fs.listStatus(path, glob_filter)]


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    marker, fs = _get_path_and_filesystem(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    path, fs = _get_path_and_filesystem(spark, folder)
    return fs.getContentSummary(path).getLength()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the input files of ``df``, or return 0 if it has none."""
    files = sorted(df.inputFiles())
    sizes = [
        folder_bytes(df.sparkSession, unquote(file))
        for file in files[:: len(files) // MAX_SAMPLED_FILES + 1]
    ]
    return sum(sizes) * len(files) // len(sizes) if files else 0


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file, overwriting any existing file at ``target``. Fails if ``target`` is a directory."""
    (source_path, source_fs), (target_path, target_fs) = _get_path_and_filesystem(
        spark, source
    ), _get_path_and_filesystem(spark, target)
    streams = source_fs.open(source_path), target_fs.create(target_path, True)
    getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
        *streams, 1 << 16, True
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI so it resolves consistently across libraries and machines."""
    path, fs = _get_path_and_filesystem(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def _get_path_and_filesystem(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
