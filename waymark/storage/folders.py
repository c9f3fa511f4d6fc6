"""Folder utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist, and return its path."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    return path


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's children, or an empty list if the folder is missing."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all files from `source` to `target`, with a single rename per file."""
    ensure_folder(spark, target)
    for name in list_child_names(spark, source):
        file_system, source_path = hadoop_path(spark, f"{source}/{name}")
        if not file_system.rename(
            source_path, hadoop_path(spark, f"{target}/{name}")[1]
        ):
            raise OSError(f"could not move {source}/{name} to {target}")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that tasks can open without knowing the default file system."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toUri().toASCIIString()
