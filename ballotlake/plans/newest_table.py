"""A stored table that keeps each URL's newest row, upserted batch by batch.

Rows lie in buckets by URL.  Every bucket has two places, ``slot=0`` and ``slot=1``;
a merge writes the buckets that its batch touches to their unused place and then
notes the new places in a small state file, of which there are two as well.  So a
merge costs as much as the touched buckets, a stopped one changes nothing, and old
rows are overwritten by the next merge but one of their bucket.  One merge may run
at a time, and a reader should be done before the second merge after it began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotlake.streaming.snapshots import committed_batches

BUCKETS = 64
STATE = "merge long, buckets int, slots map<int, int>"
STATE_PREFIX = "state="


def _state(spark: SparkSession, table_dir: str) -> tuple[int, int | None, dict[int, int]]:
    """Merges so far, the number of buckets and the current slot of each filled one."""
    found = [spark.read.schema(STATE).parquet(f"{table_dir}/{STATE_PREFIX}{n}").first()
             for n in committed_batches(spark, table_dir, STATE_PREFIX)]
    return max(((r.merge, r.buckets, r.slots) for r in found), key=lambda state: state[0], default=(0, None, {}))


def _write_state(spark: SparkSession, table_dir: str, merges: int, buckets: int, slots: dict[int, int]) -> None:
    """Note where the current rows are, in place of the older of both states."""
    (spark.createDataFrame([(merges, buckets, slots)], STATE).coalesce(1)
     .write.mode("overwrite").parquet(f"{table_dir}/{STATE_PREFIX}{merges % 2}"))


def _read(spark: SparkSession, table_dir: str, schema: StructType, slots: dict[int, int]) -> DataFrame:
    paths = [f"{table_dir}/slot={slot}/bucket={bucket}" for bucket, slot in sorted(slots.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_newest(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The newest row of every URL merged so far (empty for a new table)."""
    table_dir = table_dir.rstrip("/")
    return _read(spark, table_dir, schema, _state(spark, table_dir)[2])


def merge_newest(spark: SparkSession, table_dir: str, batch: DataFrame, schema: StructType,
                 buckets: int = BUCKETS) -> DataFrame:
    """Upsert ``batch`` by ``url``, the greatest ``fetched_at`` winning; returns the whole table.

    Merging the same batch again changes nothing.  ``buckets`` counts for a new
    table only; choose it so that a bucket is a fair load for one task.
    """
    table_dir = table_dir.rstrip("/")
    merges, stored_buckets, slots = _state(spark, table_dir)
    buckets = stored_buckets or buckets
    bucket = F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")
    touched = [r[0] for r in batch.select(bucket).distinct().collect()]
    if touched:
        unused = {b: 1 - slots.get(b, 1) for b in touched}
        old = _read(spark, table_dir, schema, {b: slots[b] for b in touched if b in slots})
        newest = Window.partitionBy("bucket", "url").orderBy(F.col("fetched_at").desc())
        rows = (old.unionByName(batch.select(*schema.fieldNames())).withColumn("bucket", bucket)
                .repartition(min(buckets, len(touched)), "bucket")
                .withColumn("_place", F.row_number().over(newest)).where(F.col("_place") == 1).drop("_place"))
        (rows.withColumn("slot", F.get(F.lit([unused.get(b, 0) for b in range(buckets)]), F.col("bucket")))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot", "bucket").parquet(table_dir))
        slots, merges = {**slots, **unused}, merges + 1
        _write_state(spark, table_dir, merges, buckets, slots)
    return _read(spark, table_dir, schema, slots)
