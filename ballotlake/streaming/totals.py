"""National vote totals per (year, party) kept current over a stream of vote rows.

The totals are a streaming aggregation whose state (one row per year and
party, a bounded key set) lives in Spark's state store under the query's
checkpoint; each micro-batch writes the complete current totals as a new
snapshot.  A stopped query restarts from its checkpoint: rows already
counted are not read again and no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlake.functions.joins import checked_broadcast
from ballotlake.schemas import RESULTS
from ballotlake.streaming.snapshots import read_latest, write_batch

TOTALS = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("party_id", T.LongType(), True),
    T.StructField("party_name", T.StringType(), True),
    T.StructField("n_rows", T.LongType(), True),
    T.StructField("votes", T.LongType(), True),
])


def stream_totals(spark: SparkSession, source_dir: str, parties: DataFrame, out_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start the totals query over the Parquet files arriving in ``source_dir``.

    Returns the started ``StreamingQuery``.  With ``available_now`` the query
    processes everything present and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(RESULTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(source_dir)
    totals = rows.groupBy("year", "party_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("votes"))
    names = checked_broadcast(parties.select("party_id", "party_name"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        named = batch.join(names, "party_id", "left").select(*TOTALS.fieldNames())
        write_batch(named, out_dir, batch_id)

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published totals."""
    return read_latest(spark, out_dir, TOTALS)


def run_totals(spark: SparkSession, source_dir: str, parties: DataFrame, out_dir: str,
               checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every row now in ``source_dir`` and return the current totals."""
    query = stream_totals(spark, source_dir, parties, out_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return current_totals(spark, out_dir)
