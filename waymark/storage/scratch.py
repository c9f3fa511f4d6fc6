"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They are written as Parquet. That survives the loss of any executor, cuts lineage, and tells the
optimizer the true size of the result. Each lives in a newly made folder with a random name, and
only those folders are ever removed: when their `scratch_scope` or the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from waymark.storage.buckets import bucket_writer
from waymark.storage.folders import hadoop_path

_scoped_resources: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def create_scratch_folder(
    spark: SparkSession, label: str, lasting: bool = False
) -> str:
    """Create a folder shared by all executors and return its path.

    If `lasting` is true, the folder outlives the enclosing `scratch_scope`.
    """
    path = f"{_get_shared_root(spark)}/waymark-{label}-{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    resources = _scoped_resources.get()
    if resources is not None and not lasting:
        resources.append((file_system, jvm_path))
    return path


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if it is set, otherwise a new scratch folder."""
    return str(output) if output else create_scratch_folder(spark, "output")


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None, lasting: bool = False
) -> DataFrame:
    """Write `df` to a scratch folder and read it back in `spark` (default: the session of `df`)."""
    spark = spark or df.sparkSession
    path = create_scratch_folder(spark, label, lasting)
    bucket_writer(df).mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams don't accumulate them."""
    resources = []
    token = _scoped_resources.set(resources)
    try:
        yield
    finally:
        _scoped_resources.reset(token)
        for file_system, jvm_path in resources:
            file_system.delete(jvm_path, True)
            file_system.cancelDeleteOnExit(jvm_path)


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="waymark-"))
    return context.getCheckpointDir()
