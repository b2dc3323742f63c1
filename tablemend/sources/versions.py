"""Publish versioned outputs atomically, leaving previous versions intact.

An output is a folder of numbered versions. A version is committed by writing its marker file last, and readers use
the latest committed version. As a result, a failed or interrupted write is invisible to readers, a job can read the
version it is replacing, and nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tablemend.sources import storage

_PREFIX = "version-"
_VERSION_PATTERN = re.compile(rf"{_PREFIX}(\d+)-[0-9a-f]+")
_PUBLISHED_MARKER = "_PUBLISHED"
_DOCUMENT_FILE = "document.json"


class Version(NamedTuple):
    number: int
    folder: str


def iter_versions_newest_first(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the committed versions of an output, newest first."""
    for name in sorted(
        storage.list_child_names(spark, path, f"{_PREFIX}*"), reverse=True
    ):
        match = _VERSION_PATTERN.fullmatch(name)
        if match and storage.exists(spark, f"{path}/{name}/{_PUBLISHED_MARKER}"):
            yield Version(int(match[1]), f"{path}/{name}")


def get_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(iter_versions_newest_first(spark, path), None)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a committed version or unversioned files. Uncommitted writes are ignored."""
    if get_latest_version(spark, path):
        return True
    return storage.exists(spark, path) and (
        storage.is_file(spark, path)
        or any(
            not name.startswith((_PREFIX, "_", "."))
            for name in storage.list_child_names(spark, path, "*")
        )
    )


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed version, or ``path`` itself if there is none."""
    version = get_latest_version(spark, path)
    return version.folder if version else path


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new version folder and commit it if the block succeeds. ``number`` defaults to the next version."""
    if number is None:
        previous = get_latest_version(spark, path)
        number = previous.number + 1 if previous else 0
    folder = f"{path}/{_PREFIX}{number:010d}-{uuid.uuid4().hex[:8]}"
    yield folder
    storage.write_document(spark, f"{folder}/{_PUBLISHED_MARKER}", {"version": number})


def publish_document(spark: SparkSession, path: str, document: dict) -> None:
    """Publish a small JSON document as the current version of ``path``."""
    with new_version(spark, path) as folder:
        storage.write_document(spark, f"{folder}/{_DOCUMENT_FILE}", document)


def read_published_document(spark: SparkSession, path: str) -> dict:
    """Read the latest document published at ``path``."""
    return storage.read_document(
        spark, f"{resolve_current_folder(spark, path)}/{_DOCUMENT_FILE}"
    )
