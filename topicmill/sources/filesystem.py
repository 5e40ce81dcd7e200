"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
from typing import Any

from pyspark.sql import SparkSession

from topicmill.errors import InvalidInput

_MANIFEST = "_manifest.json"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot move {source} to {target}")


class TemporaryFolder:
    """A new folder that is deleted recursively on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def write_manifest(spark: SparkSession, folder: str, manifest: dict[str, Any]) -> None:
    """Write a folder's manifest, marking it complete. Call this after all other writes."""
    write_text(spark, f"{folder}/{_MANIFEST}", json.dumps(manifest, indent=1))


def mark_incomplete(spark: SparkSession, folder: str) -> None:
    """Truncate a folder's manifest, if present, before the folder is rewritten."""
    if exists(spark, f"{folder}/{_MANIFEST}"):
        write_text(spark, f"{folder}/{_MANIFEST}", "")


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return a folder's manifest, or None if it is missing or the write was interrupted."""
    if not exists(spark, f"{folder}/{_MANIFEST}"):
        return None
    try:
        return json.loads(read_bytes(spark, f"{folder}/{_MANIFEST}"))
    except json.JSONDecodeError:
        return None


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a complete manifest."""
    return read_manifest(spark, folder) is not None


def require_manifest(
    spark: SparkSession, folder: str, key: str, artifact_type: str
) -> dict[str, Any]:
    """Return a folder's manifest, raising unless it has the ``key`` identifying ``artifact_type``."""
    manifest = read_manifest(spark, folder)
    if manifest is None or key not in manifest:
        raise InvalidInput(f"{folder} holds no finished {artifact_type}")
    return manifest


def fingerprint(metadata: dict[str, Any]) -> str:
    """Return a short, deterministic hash of ``metadata``."""
    return hashlib.sha256(json.dumps(metadata, sort_keys=True).encode()).hexdigest()[
        :16
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def numbered_folder_path(parent: str, prefix: str, number: int) -> str:
    """Return the path of a numbered folder, such as a checkpoint or a table version."""
    return f"{parent}/{prefix}-{number:08d}"


def list_folder_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Return the folder numbers for ``prefix`` in ascending order, including incomplete ones."""
    name_parts = (name.rpartition("-") for name in list_child_names(spark, parent))
    return sorted(
        int(number)
        for stem, _, number in name_parts
        if stem == prefix and number.isdigit()
    )


def find_latest_complete_number(
    spark: SparkSession, parent: str, prefix: str, max_number: int | None = None
) -> int | None:
    """Return the highest folder number up to ``max_number`` with a complete manifest, or None."""
    for number in reversed(list_folder_numbers(spark, parent, prefix)):
        in_range = max_number is None or number <= max_number
        if in_range and is_complete(
            spark, numbered_folder_path(parent, prefix, number)
        ):
            return number
    return None
