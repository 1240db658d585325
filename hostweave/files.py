"""Small-file I/O and directory listing on any file system Spark supports: local, HDFS or an object store."""

import json
import re
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a percent-encoded URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = locate(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in ``folder`` that match a glob pattern, fetching them all from the JVM in a single call."""
    fs, hadoop_path = locate(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if the file already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, data: Any) -> None:
    write_bytes(spark, path, json.dumps(data, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))
