"""Folders that jobs of this process have made, so that exactly those can be removed again."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_made: set[str] = set()


def new_folder(parent: str, name: str) -> str:
    """The path of a new folder under ``parent``, which this process may remove later."""
    folder = f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _made.add(folder)
    return folder


def made_here(folder: str) -> bool:
    return folder in _made


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder from ``new_folder`` with all it holds; any other path is an error."""
    if folder not in _made:
        raise ValueError(f"not made by this process: {folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _made.discard(folder)


def folders(spark: SparkSession, parent: str, *names: str) -> list[str]:
    """The folders under ``parent`` that ``new_folder`` has made for these names, in any process."""
    path = spark._jvm.org.apache.hadoop.fs.Path(parent)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return [f"{parent.rstrip('/')}/{f}" for f in found if f.rpartition("-")[0] in names]
