"""Writing intermediate and final tables.

``materialize`` writes a DataFrame once to the shared checkpoint folder and
reads it back, so expensive stages (page parsing) run once even when several
outputs use them, and a lost executor costs a re-read, not a re-parse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ballotlake.session import scratch_path


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh scratch folder and read it back."""
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir`` when given, else a fresh folder under the checkpoint folder."""
    return out_dir if out_dir else scratch_path(spark, job)


def subdir(root: str, name: str) -> str:
    return os.path.join(root, name)
