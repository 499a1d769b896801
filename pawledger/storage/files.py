"""File system operations that the DataFrame API lacks, implemented with the session's Hadoop client."""

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from pawledger.operators.joins import BLOOM_FILTER_MAX_KEYS

# File stream options. By default, Spark ignores files more than a week older than the newest one it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Maximum input size of a micro-batch when processing a backlog. This limits reprocessing after a failure and,
# at 64 bytes or more per stored export row, keeps a batch within the capacity of its Bloom filter.
MAX_BATCH_BYTES = 64 * BLOOM_FILTER_MAX_KEYS
BOUNDED_FILE_STREAM_OPTIONS = {
    **FILE_STREAM_OPTIONS,
    "maxBytesPerTrigger": MAX_BATCH_BYTES,
}

# Unlike Snappy, zstd also compresses non-repeating strings with few distinct characters, such as hashes and ids.
PARQUET_CODEC = "zstd"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, as Spark reports it for input files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern, or an empty list if the folder does not exist."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, folder, pattern)
    )


def list_hidden_paths(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Recursively find the paths that Spark skips as hidden, and map each to whether it is a folder."""
    hidden_paths, glob_prefix = {}, ""
    while _glob_statuses(spark, folder, f"{glob_prefix}*"):
        for status in _glob_statuses(spark, folder, f"{glob_prefix}[_.]*"):
            if not re.search("/_[^/]*=[^/]*$", path := status.getPath().toString()):
                hidden_paths[path] = status.isDirectory()
        glob_prefix += "*/"
    return hidden_paths


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file that this run has just written to its final path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")
