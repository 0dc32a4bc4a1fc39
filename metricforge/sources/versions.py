"""Stored tables that a stopped write can't harm.

Every full write of a table goes to a new folder ``version-<n>`` beside the old
ones. Spark marks a folder as complete when all of its files are there, and readers
take the newest complete one, so a table changes in a single step: before it readers
see the old rows, after it the new ones. Old versions stay until someone removes
them; :func:`old_versions` names them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PREFIX = "version-"


def _files(spark: SparkSession, path: str):
    """The file system and folder of a path, local or remote."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, folder = _files(spark, path)
    return fs.exists(folder)


def _numbers(spark: SparkSession, path: str, complete: bool) -> list[int]:
    fs, folder = _files(spark, path)
    if not fs.exists(folder):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]
    numbers = sorted(int(n.removeprefix(PREFIX)) for n in names if n.startswith(PREFIX) and n.removeprefix(PREFIX).isdigit())
    return [n for n in numbers if not complete or path_exists(spark, f"{path}/{PREFIX}{n}/_SUCCESS")]


def next_version(spark: SparkSession, path: str) -> str:
    """The folder for a table's next version: one that no write has used yet."""
    return f"{path.rstrip('/')}/{PREFIX}{max(_numbers(spark, path, complete=False), default=0) + 1}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of a table's newest complete version, if it has one."""
    done = _numbers(spark, path, complete=True)
    return f"{path.rstrip('/')}/{PREFIX}{done[-1]}" if done else None


def old_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of ``path`` that readers no longer use: older versions, and writes
    that were stopped before the newest complete one."""
    done = _numbers(spark, path, complete=True)
    return [f"{path.rstrip('/')}/{PREFIX}{n}" for n in _numbers(spark, path, complete=False) if done and n < done[-1]]
