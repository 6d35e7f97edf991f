"""Cutting lineage by writing an intermediate result to the shared folder.

Iterative jobs write each iteration's state as Parquet under the session's
shared folder and read it back.  The returned DataFrame has a one-node plan
and no lineage, so neither plans nor recomputation after a lost executor grow
with the number of iterations, and the write costs one job (a reliable RDD
checkpoint would recompute its input in a second job).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fieldbook.session import work_dir

# Without it, shuffle files stay on the executors' disks until the JVM collects their plan.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Rows pass to Python 4 MB at a time, since a batch takes several times its size in the JVM and in Python."""
    return setting(spark, _BATCH_BYTES, str(4 << 20))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and return it read back."""
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class Workspace:
    """Named intermediate tables of one job run, under one new folder.

    :meth:`save` writes a table once and returns it read back; :meth:`drop`
    removes tables whose readers are done; :meth:`close` removes all of them.
    A job that returns a DataFrame over a saved table leaves that table for its
    caller.  Only folders written through this object are removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.names: list[str] = []

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` and return it read back.

        Rows pass to Python in small batches, and the shuffle files of the write are freed when it ends.
        """
        if name in self.names:
            raise ValueError(f"{name} is already saved in this workspace")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with setting(self.spark, _FREE_SHUFFLES, "true"), small_batches(self.spark):
            writer.parquet(f"{self.root}/{name}")
        self.names.append(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            self.names.remove(name)
            _delete(self.spark, f"{self.root}/{name}")

    def close(self) -> None:
        self.drop(*list(self.names))


class IterationStore:
    """Folders holding successive states of one iterative job run.

    :meth:`write` stores a state and returns it read back;
    :meth:`drop_older` removes the folders of states before the newest one.
    Only folders written through this object in the same run are removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.paths: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = work_dir(self.spark, self.name)
        df.write.mode("errorifexists").parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def drop_older(self) -> None:
        for path in self.paths[:-1]:
            _delete(self.spark, path)
        self.paths = self.paths[-1:]


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
