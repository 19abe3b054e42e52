"""Hadoop FileSystem helpers for the file operations that Spark's readers and writers do not provide."""

import re
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

# The name of a row's source file, decoded because Spark returns it percent-encoded.
FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so the file name matches literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", name)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_dirs_containing(spark: SparkSession, root: str, name: str) -> set[str]:
    """Return the immediate subdirectories of ``root`` that contain a file or directory called ``name``."""
    fs, pattern = get_filesystem_and_path(spark, f"{root}/*/{name}")
    return {
        f"{root}/{status.getPath().getParent().getName()}"
        for status in fs.globStatus(pattern) or []
    }


def get_modification_times(spark: SparkSession, directory: str) -> dict[str, datetime]:
    """Map each file name in ``directory`` to its UTC modification time. A missing directory yields an empty dict."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    return {
        status.getPath().getName(): datetime(1970, 1, 1)
        + timedelta(milliseconds=status.getModificationTime())
        for status in (fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else [])
        if status.isFile()
    }


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory to an unused path on the same file system."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")
