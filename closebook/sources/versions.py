"""Versioned output folders for non-destructive overwrites.

Each write goes to a new ``version-N`` subfolder, and readers use the latest committed version. A failed
rerun therefore leaves the last successful output in place, and concurrent readers are unaffected.
Earlier versions are retained until their owner deletes them.
"""

import re

from pyspark.sql import SparkSession

from closebook.sources.folders import has_success_marker, subfolder_names

# Write option that forces a success marker, even if markers are disabled on the cluster.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

_VERSION_PATTERN = re.compile(r"version-([0-9]{6,})")


def next_version(spark: SparkSession, path: str) -> str:
    """Return the folder for the next version. Raise if ``path`` has non-hidden subfolders that are not versions."""
    names = [name for name in subfolder_names(spark, path) if not name.startswith(".")]
    if unexpected_names := [
        name for name in names if not _VERSION_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} is in use for something else: it holds {max(unexpected_names)}."
        )
    return _folder(path, max(_parse_version_numbers(names), default=0) + 1)


def latest_committed_version(spark: SparkSession, path: str) -> str | None:
    """The newest version that was written to the end, if any. A folder without versions is its own only one."""
    return next(
        (
            folder
            for folder in _list_versions(spark, path) or [path]
            if has_success_marker(spark, folder)
        ),
        None,
    )


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Resolve a versioned output to its ``latest_committed_version``. Return any other path unchanged."""
    if not _list_versions(spark, path):
        return path
    if folder := latest_committed_version(spark, path):
        return folder
    raise FileNotFoundError(f"No version of {path} was written to the end.")


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    """List all version folders, committed or not, latest first."""
    return [
        _folder(path, version)
        for version in _parse_version_numbers(subfolder_names(spark, path, "version-*"))
    ]


def _parse_version_numbers(names: list[str]) -> list[int]:
    return sorted(
        (int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match),
        reverse=True,
    )


def _folder(path: str, version: int) -> str:
    return f"{path}/version-{version:06d}"
