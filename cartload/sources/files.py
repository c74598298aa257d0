"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join(directory: str, *names: str) -> str:
    """Join path segments onto `directory`, which may be a URI."""
    return "/".join([directory.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the Spark job that wrote `directory` committed all of its files."""
    return exists(spark, join(directory, "_SUCCESS"))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List `path`, `length` and `modificationTime` of the data files without opening them."""
    return spark.read.format("binaryFile").load(list(paths)).drop("content")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a progress marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot rename {path} to {new_path}")


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Mark a directory this application just created for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.deleteOnExit(hadoop_path)


def delete_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that this application created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
