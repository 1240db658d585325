"""Versioned output directories with atomic publishing.

Each write goes to a new numbered directory and is committed by adding a marker file. Readers use the latest
committed directory, so a rerun replaces the output without deleting anything, and an interrupted run leaves the
previous version current. Assumes a single writer.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from hostweave import files

_MARKER = "_PUBLISHED"


def _list_version_numbers(
    spark: SparkSession, root: str, suffix: str = ""
) -> list[int]:
    paths = files.glob_paths(spark, root, f"v{'[0-9]' * 8}{suffix}")
    return sorted((int(path.removesuffix(suffix)[-8:]) for path in paths), reverse=True)


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new version directory under ``root`` and publish it if the ``with`` block succeeds."""
    version_dir = (
        f"{root}/v{max(_list_version_numbers(spark, root), default=0) + 1:08d}"
    )
    yield version_dir
    files.write_bytes(spark, f"{version_dir}/{_MARKER}", b"")


def published_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """Return the published version directories under ``root``, newest first."""
    return (
        f"{root}/v{version:08d}"
        for version in _list_version_numbers(spark, root, f"/{_MARKER}")
    )


def is_published(spark: SparkSession, root: str) -> bool:
    return any(published_versions(spark, root))


def current_version(spark: SparkSession, root: str) -> str:
    """Return the latest published version directory under ``root``."""
    version_dir = next(published_versions(spark, root), None)
    if version_dir is None:
        raise FileNotFoundError(f"Nothing has been published under {root}")
    return version_dir


class RollingVersions:
    """Publishes successive versions within a run and deletes that run's superseded versions."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._current: list[str] = []
        self._superseded: list[str] = []

    @contextmanager
    def new_version(self, supersedes_earlier: bool) -> Iterator[str]:
        """Yield a new version directory. Superseded versions are retained for one more cycle for in-flight readers."""
        with new_version(self._spark, self._root) as version_dir:
            yield version_dir
        if supersedes_earlier:
            for expired_dir in self._superseded:
                filesystem, path = files.locate(self._spark, expired_dir)
                filesystem.delete(path, True)
            self._superseded, self._current = self._current, []
        self._current.append(version_dir)
