"""Small file-system helpers over Hadoop's FileSystem API.

They work the same for local folders, HDFS and object stores, because
Spark itself resolves the path scheme.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (created new; fails if it exists)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A cheap identity of input files: path, length and modification time."""
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            s = it.next()
            parts.append(f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}")
    import hashlib

    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all entries (files and folders) of ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder and all in it."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
