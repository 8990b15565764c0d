"""Directory listings, marker files and file streams on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Maximum input size per micro-batch. Files are never split across batches.
MAX_BATCH_BYTES = 256 << 30


class File(NamedTuple):
    path: str
    size: int
    modified: int


class Entry(NamedTuple):
    name: str
    path: str
    is_folder: bool


class Layout(Enum):
    EMPTY = auto()
    FLAT = auto()
    PARTITIONED = auto()


def _java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Catalogs resolve relative paths against a different base."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of the path relative to its file system root."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path).close()


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return paths matching a glob, including hidden ones, fetched from the JVM in bulk."""
    file_system, hadoop_path = _locate(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def walk(spark: SparkSession, path: str) -> Iterator[File]:
    """Lazily yield the file at ``path`` or, for a directory, its non-hidden files recursively."""
    file_system, hadoop_path = _locate(spark, path)

    # Directory listings include sizes and modification times, avoiding a request per file.
    def walk_directory(directory) -> Iterator[File]:
        statuses = file_system.listStatusIterator(directory)
        while statuses.hasNext():
            status = statuses.next()
            entry_path = status.getPath().toString()
            if not is_hidden(entry_path.rpartition("/")[2]):
                yield from walk_entry(entry_path, status)

    def walk_entry(entry_path: str, status) -> Iterator[File]:
        if status.isFile():
            yield File(entry_path, status.getLen(), status.getModificationTime())
        else:
            yield from walk_directory(status.getPath())

    return walk_entry(path, file_system.getFileStatus(hadoop_path))


def version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the sizes and modification times of the files from :func:`walk`.

    Markers and other hidden files do not affect the fingerprint.
    """
    file_stats = [(file.size, file.modified) for file in sorted(walk(spark, path))]
    return hashlib.sha256(repr(file_stats).encode()).hexdigest()[:16]


def iter_entries(spark: SparkSession, directory: str) -> Iterator[Entry]:
    """Yield a directory's entries, skipping hidden files and markers, or nothing if it is missing."""
    file_system, hadoop_path = _locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        path = status.getPath().toString()
        name = path.rpartition("/")[2]
        if not is_hidden(name):
            yield Entry(name, path, status.isDirectory())


def layout(spark: SparkSession, table_path: str) -> Layout:
    """Detect a table's directory layout by inspecting only its first entry."""
    first_entry = next(iter_entries(spark, table_path), None)
    if first_entry is None:
        return Layout.EMPTY
    return Layout.PARTITIONED if first_entry.is_folder else Layout.FLAT


def read_first_line(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> str | None:
    """Return the first non-blank line of a file, decompressing it if necessary."""
    file_system, hadoop_path = _locate(spark, path)
    codec_factory_cls = _java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_cls(file_system.getConf()).getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        io = spark._jvm.java.io
        uncompressed_stream = codec.createInputStream(stream) if codec else stream
        reader = io.BufferedReader(io.InputStreamReader(uncompressed_stream, encoding))
        lines = (line.removeprefix("\ufeff") for line in iter(reader.readLine, None))
        return next((line for line in lines if line.strip()), None)
    finally:
        stream.close()


def stream_reader(
    spark: SparkSession, schema: StructType, limit_batch_size: bool = True
) -> DataStreamReader:
    """Build a stream reader that accepts files of any age, overriding Spark's one-week default.

    If ``limit_batch_size`` is false, all files discovered together form a single micro-batch.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        if limit_batch_size
        else reader
    )


@dataclass(frozen=True)
class Journal:
    """Records completed steps as empty marker files so that a restarted job can skip them."""

    spark: SparkSession
    folder: str

    def __contains__(self, step: str) -> bool:
        return exists(self.spark, f"{self.folder}/{step}")

    def record(self, step: str) -> None:
        touch(self.spark, f"{self.folder}/{step}")
