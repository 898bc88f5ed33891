"""CSV in and out, in the dialect other tools read without loss.

Writing: UTF-8, a header row, fields quoted only when they hold a comma,
quote or line break, quotes doubled, null as an empty field, and leading or
trailing spaces (no-break spaces too) kept.  Reading: the same dialect,
columns matched to the declared schema by header name, not position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's CSV defaults escape quotes with a backslash and trim values; these
# options give standard CSV instead.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, partition_by=None, single_file: bool = False,
              order_by=None) -> None:
    """Overwrite ``path`` with ``df`` as CSV.

    ``single_file`` writes one part file (use it for small exports only: one
    task writes everything); ``order_by`` sorts the rows first, which with
    ``single_file`` gives one globally ordered file.
    """
    if single_file:
        df = df.repartition(1)
        df = df.sortWithinPartitions(*order_by) if order_by else df
    elif order_by:
        df = df.orderBy(*order_by)
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             extra_columns: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header, matching columns to ``schema`` by name.

    Every declared column must appear in the header (in any order); empty
    fields read as null, other text is kept exactly.  ``multiLine`` allows
    quoted line breaks, so each file is read by one task.  A folder without
    files, as an export of no rows leaves it, gives no rows.
    """
    fields = list(schema.fields) + (list(extra_columns.fields) if extra_columns else [])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    if files.select("path").isEmpty():
        return spark.createDataFrame([], T.StructType(fields))
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
           .option("mode", "FAILFAST").csv(path))
    missing = [f.name for f in fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields])
