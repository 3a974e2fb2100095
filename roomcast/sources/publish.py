"""Outputs that are complete whenever they can be seen.

A job writes to a staging folder, checks what it wrote, and then renames the
folder into place. A run that fails earlier leaves the published output as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path as Hadoop knows it, and its file system, which may be local, HDFS or an object store."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it does not exist."""
    located, files = _located(spark, path)
    if not files.exists(located):
        return []
    return [entry.getPath().getName() for entry in files.listStatus(located) if entry.isDirectory()]


def publish(spark: SparkSession, path: str, write: Callable[[str], None],
            check: Callable[[str], None] | None = None) -> str | None:
    """Let ``write`` fill a staging folder and put it in the place of ``path``.

    ``check`` gets the staging folder and raises if anything is wrong with it. An
    output that was there before is kept under a new name beside the new one, which is
    returned. So nothing is lost, and removing old outputs is up to their owner.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    mark = uuid.uuid4().hex[:12]
    staging, files = _located(spark, f"{parent}/_staging-{name}-{mark}")
    try:
        write(staging.toString())
        if check:
            check(staging.toString())
    except BaseException:
        files.delete(staging, True)  # made above, in this run
        raise
    target, _ = _located(spark, path)
    replaced = None
    if files.exists(target):
        replaced = f"{parent}/_replaced-{name}-{mark}"
        if not files.rename(target, _located(spark, replaced)[0]):
            raise OSError(f"cannot set aside {path}")
    files.mkdirs(target.getParent())
    if not files.rename(staging, target):
        raise OSError(f"cannot move {staging} to {path}")
    return replaced
