"""Path utilities that use the Hadoop FileSystem API to resolve paths the same way Spark does."""

import posixpath

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append ``parts`` to a folder given as a plain path or a URI."""
    return posixpath.join(folder, *parts)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents. Do nothing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob ``pattern``."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
