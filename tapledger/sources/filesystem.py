"""Hadoop FileSystem helpers that work on any path Spark can resolve.

None of these operations deletes data.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def holds(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` equals or is nested under ``folder``, comparing fully qualified URIs."""
    return _as_folder_uri(spark, path).startswith(_as_folder_uri(spark, folder))


def _as_folder_uri(spark: SparkSession, path: str) -> str:
    return qualify_path(spark, path).rstrip("/") + "/"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if ``folder`` is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a file or directory staged by this job to its final ``path``, which must not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} cannot be published; is another writer at work?")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a staging file and renaming it."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_path(spark, staging_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    publish(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def set_modification_times(
    spark: SparkSession, folder: str, milliseconds: Mapping[str, int]
) -> None:
    """Set the modification times of the named files in ``folder``, in epoch milliseconds."""
    fs, hadoop_path = _resolve_path(spark, folder)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for name, mtime in milliseconds.items():
        fs.setTimes(path_cls(hadoop_path, name), mtime, -1)
