"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from collections.abc import Iterable
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, because one Py4J call per entry is slow for large listings.
    entries = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(entries).mkString("\0")
    )
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    (fs, source), (_, target) = resolve_path(spark, path), resolve_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def write_marker(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Atomically create a small marker file."""
    fs, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(spark, f"{path.rpartition('/')[0]}/.{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def read_marker(spark: SparkSession, path: str) -> str:
    """Read the text of a file written by `write_marker`."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def refuse_overlap(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if an output path equals, contains or is nested under an input or another output."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = resolve_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    seen_paths = [qualify_path(path) for path in inputs]
    for output in map(qualify_path, outputs):
        for other in seen_paths:
            if output.startswith(other) or other.startswith(output):
                raise ValueError(f"the output {output} overlaps {other}")
        seen_paths.append(output)


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
