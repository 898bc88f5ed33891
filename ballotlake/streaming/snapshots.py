"""Snapshot folders written by streaming micro-batches.

A micro-batch writes its output to ``<root>/batch=<id>``.  A replayed batch
(after a failure) overwrites its own folder with the same content, so
outputs are exactly-once even though the sink is plain Parquet.  Readers
take the committed folders (those with ``_SUCCESS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _filesystem(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, root: str, prefix: str = "batch=") -> list[int]:
    """Ids of the ``<prefix><id>`` folders under ``root`` that finished writing."""
    path, fs = _filesystem(spark, root)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed snapshot, or an empty DataFrame."""
    ids = committed_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, ids[-1]))
