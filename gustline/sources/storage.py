"""Helpers for paths, folders and small marker files, using Spark's Hadoop file systems."""

import posixpath
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(root: str, *parts: str) -> str:
    """Join ``parts`` onto the path or URI ``root``."""
    return "/".join([root.rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute ``path`` with its scheme, matching how Spark reports input files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker of a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the success marker in ``folder`` unless Spark's committer already has."""
    file_system, marker = resolve_hadoop_path(spark, join(folder, SUCCESS_MARKER))
    file_system.createNewFile(marker)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted child names of a folder of runs, days or versions; empty if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Join in the JVM: one Py4J call per path would take many seconds for weeks of stream versions.
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(posixpath.basename(path) for path in joined_paths.split("\0") if path)


def list_partition_folders(
    spark: SparkSession, root: str, column: str
) -> dict[str, str]:
    """Map each partition value to its ``column=VALUE`` folder directly under ``root``."""
    prefix = f"{column}="
    return {
        unquote(name.removeprefix(prefix)): join(root, name)
        for name in list_child_names(spark, root)
        if name.startswith(prefix)
    }


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    temp_file = f"{path}.{uuid4().hex}.part"
    file_system, temp_path = resolve_hadoop_path(spark, temp_file)
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_file, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
