"""Mixing document sources to target weights, with DataFrame operations only.

1. Every source gets a target number of words from its weight, bounded by how
   often its documents may repeat.
2. A source's documents are dealt into blocks by a hash.  Blocks are taken in
   permuted order until the target is met: whole passes first, then the part of
   a pass that remains.  Blocks are disjoint, so a document appears once a pass.
3. A splitting tree deals the taken blocks among output shards: each node splits
   its quota of every source in two and draws the blocks for either side at
   random.  Every block lands exactly once, and no task sorts more than a source.
4. Documents join their block's plan and are shuffled inside their shard.

The tree and the quotas work on the table of blocks, which grows with the number
of sources and not with the documents.  All draws are hashes, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlake.plans.storage import materialize

BLOCKS = 1024  # blocks of a source at most
ROUNDS = 6     # times that blocks are taken in order; each leaves room for smaller ones only
WORDS_PER_SHARD = 50_000_000


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; null and blank texts have none."""
    bare = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, "[ \t\n\x0b\f\r]+"))).cast("long")


def _block(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), doc_id), F.lit(BLOCKS)).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, source_size)``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source; what
    is cut off goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    named = sizes.withColumn("place", F.row_number().over(
        everything.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(
        F.col("place") - 1, F.lit(len(weights))).cast("int") + 1)
    # Filling all sources at one level per weight, those with the least room for their weight are full first.
    capped = named.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    by_room = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    levels = capped.withColumn("level", level).withColumn("full", F.col("level") >= F.col("cap") / F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.withColumn("common", common).select("source", "source_size", F.when(
        F.col("full"), F.col("cap")).otherwise(F.col("common") * F.col("weight")).alias("target"))


def taken_blocks(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """``blocks(source, block, words)`` with their source's figures and ``copies`` to take."""
    target, size = F.col("target"), F.col("source_size")
    passes = F.when(size > 0, F.floor(target / size)).otherwise(0)
    known = (blocks.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .drop("_source").withColumn("passes", passes).withColumn("rest", target - F.col("passes") * size))
    of_source = Window.partitionBy("source")
    permuted = of_source.orderBy(F.xxhash64(F.lit("order"), "source", "block"), "block")
    filled = known.withColumn("fits", F.lit(False)).withColumn("gap", F.col("rest"))
    # Each round takes blocks up to the first that overshoots; the next skips all that can't fit any more.
    for _ in range(ROUNDS):
        open_words = F.when(~F.col("fits") & (F.col("words") <= F.col("gap")), F.col("words"))
        filled = (filled.withColumn("open", open_words)
                  .withColumn("upto", F.sum("open").over(permuted.rowsBetween(Window.unboundedPreceding, 0)))
                  .withColumn("new", F.col("open").isNotNull() & (F.col("upto") <= F.col("gap")))
                  .withColumn("gap", F.col("gap") - F.coalesce(F.sum(F.when(F.col("new"), F.col("words"))).over(of_source), F.lit(0)))
                  .withColumn("fits", F.col("fits") | F.col("new")))
    fits = F.col("fits")
    # One more block may come closer to the target than stopping here.
    miss = F.when(~fits, F.abs(F.col("gap") - F.col("words")))
    closest = F.min(F.struct(F.when(miss < F.col("gap"), miss).alias("miss"), "block")).over(
        of_source.orderBy(F.when(miss < F.col("gap"), 0).otherwise(1))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    extra = (miss < F.col("gap")) & (closest["block"] == F.col("block"))
    return filled.withColumn("copies", (F.col("passes") + F.when(fits | extra, 1).otherwise(0)).cast("int")).select(
        "source", "block", "source_size", "target", "copies")


def split_among_shards(plan: DataFrame, levels: int) -> DataFrame:
    """``plan`` with ``shards``: for each copy of a block one of ``2 ** levels`` shards."""
    units = plan.where("copies > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
                                            F.lit(0).alias("shard"))
    for level in range(levels):
        node = Window.partitionBy("shard", "source")
        draw = F.row_number().over(node.orderBy(F.xxhash64(F.lit(level), "block", "copy"), "block", "copy"))
        # A coin decides which side gets the odd block.
        coin = F.pmod(F.xxhash64(F.lit(level), "shard", "source"), F.lit(2))
        units = units.withColumn("shard", 2 * F.col("shard") + F.when(
            2 * draw - coin > F.count("*").over(node), 1).otherwise(0))
    dealt = units.groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return plan.join(dealt.withColumnsRenamed({"source": "_source", "block": "_block"}), same, "left").select(
        *plan.columns, F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def mixing_plan(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2) -> tuple[DataFrame, DataFrame]:
    """What the mix takes: per row of ``docs`` and per block.

    The first table has ``doc_id, source, block, size, source_size, target,
    taken, shards``, one row per row of ``docs``; ``taken`` counts its words as
    often as they are taken.  Null sources form one source, null texts have no
    words, rows without ``doc_id`` share one block, and repeated rows are taken
    alike.  An empty table gives empty tables.
    """
    sized = materialize(spark, docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), _block(F.col("doc_id")).alias("block"),
        word_count(F.col("text")).alias("size")), "sizes")
    blocks = materialize(spark, sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    sources = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = materialize(spark, taken_blocks(blocks, source_targets(sources, weights, share, most)), "taken")
    words = blocks.agg(F.sum("words")).first()[0] or 0
    levels = max(2, int(share * words / WORDS_PER_SHARD).bit_length())
    plan = materialize(spark, split_among_shards(plan, levels), "plan")
    rows = _with_plan(sized, plan).select(
        "doc_id", "source", "block", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "shards")
    return rows, plan


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    named = plan.withColumnsRenamed({"source": "_source", "block": "_block"})
    same = F.col("source").cast("string").eqNullSafe(F.col("_source")) & (_block(F.col("doc_id")) == F.col("_block"))
    return rows.join(named, same).drop("_source", "_block")


def mix_documents(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents with the columns of ``docs``, one row per time a document is taken.

    Each shard is one or more output partitions in random order.  See
    ``mixing_plan`` for the settings and for odd rows.
    """
    _, plan = mixing_plan(spark, docs, **settings)
    slim = plan.where("copies > 0").select("source", "block", F.col("shards").alias("_shards"))
    return (_with_plan(docs, slim).withColumn("_shard", F.explode("_shards"))
            .withColumn("_place", F.xxhash64("_shard", "doc_id"))
            .repartition("_shard", F.pmod("_place", F.lit(8))).sortWithinPartitions("_shard", "_place")
            .select(*docs.columns))
