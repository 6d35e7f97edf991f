"""Running counts over a stream, kept in restartable state.

:func:`start_running_counts` aggregates a streaming DataFrame by keys with
Spark's state store and writes, for every micro-batch, only the keys whose
count changed (``update`` mode) into ``<out>/updates/batch=<id>``.  Offsets
and state live in the checkpoint folder, so a stopped query resumes where it
left off; a micro-batch replayed after a failure overwrites its own folder, so
no update is applied twice.  :func:`current_counts` reads the latest count of
every key: the update with the highest batch id.

No watermark is set: rows that arrive late still add to their own key, and
state holds one entry per key ever seen.  State therefore grows with the key
count, so queries use the RocksDB state store (state on local disk of each
executor, snapshots in the checkpoint folder) unless the session names a
provider already.  A restarted query keeps the provider recorded in its
checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose a non-default one."""
    current = spark.conf.get(STATE_PROVIDER_CONF, DEFAULT_PROVIDER)
    if current == DEFAULT_PROVIDER:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def start_running_counts(stream: DataFrame, keys: Sequence[str], count_name: str, out_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         processing_time: str | None = None, compact_every: int = 50) -> StreamingQuery:
    """Start a query that keeps ``count(*)`` per ``keys`` of ``stream`` up to date under ``out_dir``.

    Every ``compact_every`` micro-batches the updates so far are folded into
    a snapshot, so reading the current counts never has to merge more than
    one snapshot and ``compact_every`` update folders.
    """
    use_disk_backed_state(stream.sparkSession)
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))

    def write_updates(batch, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_counts(batch.sparkSession, out_dir, keys, count_name, batch_id)

    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(write_updates)
              .option("checkpointLocation", checkpoint_dir))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_snapshot(spark: SparkSession, out_dir: str, upto: int | None = None) -> int | None:
    """Batch id of the newest snapshot under ``out_dir``, of batch ``upto`` at most (folder listing only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/snapshots")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
           if st.isDirectory() and st.getPath().getName().startswith("upto=")
           and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return max((i for i in ids if upto is None or i <= upto), default=None)


def current_counts(spark: SparkSession, out_dir: str, keys: Sequence[str], count_name: str,
                   upto: int | None = None) -> DataFrame:
    """The latest count of every key written by :func:`start_running_counts`.

    Reads the newest snapshot and the update folders after it (older update
    folders are pruned by their batch number); with ``upto`` only batches up
    to that id are considered.
    """
    return _counts_since(spark, out_dir, keys, count_name, _latest_snapshot(spark, out_dir, upto), upto)


def _counts_since(spark: SparkSession, out_dir: str, keys: Sequence[str], count_name: str, snapshot: int | None,
                  upto: int | None) -> DataFrame:
    """The counts of ``snapshot`` brought up to batch ``upto`` by the updates after it."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    if snapshot is not None:
        updates = updates.where(F.col("batch") > snapshot)
    if upto is not None:
        updates = updates.where(F.col("batch") <= upto)
    parts = updates.select(*keys, count_name, "batch")
    if snapshot is not None:
        base = spark.read.parquet(f"{out_dir}/snapshots/upto={snapshot}")
        parts = base.select(*keys, count_name, F.lit(snapshot).alias("batch")).unionByName(parts)
    return parts.groupBy(*keys).agg(F.max_by(count_name, "batch").alias(count_name))


def compact_counts(spark: SparkSession, out_dir: str, keys: Sequence[str], count_name: str, upto: int) -> None:
    """Write the counts as of batch ``upto`` as a snapshot.

    A batch that is replayed rewrites its snapshot from older ones only, so a crash in between loses nothing.
    """
    current = _counts_since(spark, out_dir, keys, count_name, _latest_snapshot(spark, out_dir, upto - 1), upto)
    current.write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={upto}")
