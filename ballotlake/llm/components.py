"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.plans.storage import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the smallest node.

    Alternates two star steps until every link points at its component's
    smallest node: each node first hands its larger neighbours to its smallest
    one, then its smaller neighbours.  The steps are minima and joins on keys,
    so neither a component nor a node's neighbours are ever gathered in one
    place.  Each step is written to the checkpoint folder to cut the lineage.
    Links with nulls and links from a node to itself are ignored; an empty
    table gives an empty result.
    """
    edges = materialize(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        tops = edges.groupBy("u").agg(F.min("v").alias("m"), F.max("v").alias("last"))
        open_ends = edges.join(edges.select(F.col("u").alias("v")).distinct(), "v", "left_semi")
        if open_ends.isEmpty() and tops.where("m <> last").isEmpty():
            break
        # Smaller neighbours of a node move to its smallest neighbour.
        small = (edges.join(tops.select("u", "m"), "u")
                 .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u <> v").distinct())
        # Larger neighbours of a node move to the smallest node around it.
        lowest = small.groupBy("u").agg(F.min("v").alias("m"))
        large = (small.join(lowest.select(F.col("u").alias("v"), "m"), "v", "left")
                 .select("u", F.coalesce("m", "v").alias("v")).distinct())
        edges = materialize(spark, large, "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
