"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Every text is reduced to its distinct word shingles, a hash of that set and
   a MinHash signature.  Texts with equal sets form one class, so copies cost
   one row from here on.
2. The forest holds several orders of the classes, each sorted by another part
   of the signature.  Classes that agree on the first values of an order form a
   region.  Regions with many members are cut deeper (more signature values
   must agree) until they are small, so depth adapts to the region.
3. Inside a region each class is compared with those sorted next to it, which
   share the longest prefixes; small regions are thereby compared completely.
   Members of a cut region are also paired with its earliest member and with
   one that varies from region to region.
4. Candidates are confirmed on the full shingle sets: first each class's most
   similar candidate, then every candidate that would still join two
   components.  Components of confirmed links are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.components import connected_components
from ballotlake.llm.id_filter import filter_bits, may_hold
from ballotlake.llm.memory import tidy
from ballotlake.llm.spans import scramble, shingles, text_blocks, word_hashes
from ballotlake.plans.storage import materialize

SIGNATURE = 64        # MinHash values in a signature
TREES = 16            # sorted orders; each starts at its own signature values
DEPTH = 4             # signature values that a region shares at least
REGION = 32           # members above which a region is cut deeper
NEIGHBOURS = 32       # sorted neighbours compared with each member
# A pair at the threshold looks less similar than this once in some 100,000 cases.
SLACK = 0.2
# Marks in place of a likeness: a region's earliest member, and another one that varies by region.
HUB, SPARE = 2.0, -1.0

MULTIPLIERS = scramble(np.arange(1000, 1000 + SIGNATURE, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_blocks(texts):
        words, starts = word_hashes(data, offsets)
        first = np.searchsorted(starts, offsets)
        for i in range(len(offsets) - 1):
            yield shingles(words[first[i]:first[i + 1]], size)


def _signature(grams: np.ndarray) -> bytes:
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(grams), 4096):
        low = np.minimum(low, (grams[i:i + 4096, None] * MULTIPLIERS).min(0))
    # The lowest bytes of all values come first; they suffice to compare and sort signatures.
    return (low >> np.uint64(32)).astype("<u4").view(np.uint8).reshape(SIGNATURE, 4).T.tobytes()


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, signature)``; the last three are null for empty texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for grams in _sets(batch.column(1), size):
                if len(grams):
                    a = int(np.bitwise_xor.reduce(scramble(grams)).astype(np.int64))
                    b = int(np.add.reduce(scramble(grams ^ MULTIPLIERS[0])).astype(np.int64))
                    rows.append((len(grams), a, b, _signature(grams)))
                else:
                    rows.append((0, None, None, None))
            n, a, b, sig = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                 pa.array(b, pa.int64()), pa.array(sig, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tidy(run), "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def _agreement(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (rows == other).mean(-1)


def _neighbour_pairs(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare each row with the rows before it that belong to the same region."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = (np.asarray(batch.column(0)), np.asarray(batch.column(1)), np.asarray(batch.column(2)),
               np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, SIGNATURE))
        new = len(now[0])
        region, node, n, sig = now if kept is None else (np.concatenate(x) for x in zip(kept, now))
        found = []
        for back in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
            at = np.arange(max(back, len(node) - new), len(node))
            at = at[(region[at] == region[at - back]) & (node[at] != node[at - back])]
            alike = _agreement(sig[at], sig[at - back])
            sizes = np.minimum(n[at], n[at - back]) / np.maximum(n[at], n[at - back])
            good = (alike >= least - SLACK) & (sizes >= least)
            at, alike = at[good], alike[good]
            found.append((np.maximum(node[at], node[at - back]), np.minimum(node[at], node[at - back]), alike))
        kept = tuple(x[-NEIGHBOURS:] for x in (region, node, n, sig))
        if found:
            a, b, alike = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(alike)], ["a", "b", "alike"])


def candidates(classes: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, alike)`` pairs of ``classes(node, n_shingles, signature)`` worth confirming, a > b."""
    branch = F.posexplode(F.array(*[
        F.xxhash64(F.lit(t), *[F.substring("signature", 1 + SIGNATURE * byte + DEPTH * t, DEPTH) for byte in range(4)])
        for t in range(TREES)]))
    spread = classes.select("node", branch.alias("tree", "region"))
    regions = (spread.groupBy("region")
               .agg(F.count("*").alias("members"), F.min("node").alias("first"), F.max("node").alias("last"),
                    F.expr("min(node ^ region) ^ region").alias("other"))
               .where("first <> last"))
    deeper = F.when(F.col("members") > REGION, F.least(
        F.lit(16), F.ceil(2 * F.log2(F.col("members") / REGION)))).otherwise(0).cast("int")
    members = spread.join(regions, "region").withColumn("deeper", deeper)
    # Only members of shared regions carry a signature, one byte for each value.
    short = classes.select("node", "n_shingles", F.substring("signature", 1, SIGNATURE).alias("signature"))
    # The order of a tree starts behind the values that its regions share and wraps around.
    label = F.concat(F.expr(f"substring(signature, 1 + {DEPTH} * (tree + 1))"), F.col("signature"))
    sorted_members = (members.select("node", "tree", "region", "deeper").join(short, "node")
                      .withColumn("label", label)
                      .select(F.xxhash64("region", F.expr("substring(label, 1, deeper)")).alias("region"),
                              "node", "n_shingles", "signature", "tree")
                      .repartition("region").withColumn("label", label)
                      .sortWithinPartitions("region", "label", "node"))
    near = sorted_members.select("region", "node", "n_shingles", "signature").mapInArrow(
        tidy(lambda batches: _neighbour_pairs(batches, threshold)), "a long, b long, alike double")
    cut = members.where("deeper > 0")
    hubs = (cut.select(F.col("node").alias("x"), F.explode(F.array(
        F.struct(F.col("first").alias("y"), F.lit(HUB).alias("alike")),
        F.struct(F.col("other").alias("y"), F.lit(SPARE).alias("alike")))).alias("hub"))
        .select("x", "hub.*").where("x <> y")
        .select(F.greatest("x", "y"), F.least("x", "y"), "alike"))
    return near.union(hubs).groupBy("a", "b").agg(F.max("alike").alias("alike"))


def shingle_sets(docs: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """``(node, grams)``: sorted distinct shingle hashes, 8 bytes each, of the documents in ``wanted(doc_id)``.

    A filter leaves out nearly all others before their texts are read, so no text
    is shuffled; those that slip through match nothing later on.
    """
    bits = docs.sparkSession.sparkContext.broadcast(filter_bits(wanted.select(F.xxhash64("doc_id").alias("id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(bits.value, batch.column(2).to_numpy())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([g.tobytes() for g in _sets(batch.column(1), size)], pa.binary())],
                ["node", "grams"])

    doc_id = F.col("doc_id").cast("long")
    return (docs.where("doc_id IS NOT NULL").select(doc_id, F.col("text").cast("string"), F.xxhash64(doc_id))
            .mapInArrow(tidy(run), "node long, grams binary"))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose full shingle sets reach ``percent`` Jaccard similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.select("a", "b")
            .join(sets.withColumnsRenamed({"node": "a", "grams": "x"}), "a")
            .join(sets.withColumnsRenamed({"node": "b", "grams": "y"}), "b")
            .select("a", "b", "x", "y").mapInArrow(tidy(compare), "a long, b long"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Two texts are linked when their sets of ``size``-word shingles (A-Z lower
    cased, words split at ASCII white space) reach ``percent`` Jaccard
    similarity.  ``component_id`` is the smallest ``doc_id`` of the linked
    group and ``kept`` marks that document.

    Null and blank texts have no shingles and are kept, linked with nothing; so
    are rows without a ``doc_id``.  Rows that share a ``doc_id`` count as one
    document.  Other columns of ``docs`` are ignored.
    """
    signed = materialize(spark, signatures(docs, size), "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(spark, filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "classes")
    heads = (filled.join(classes.withColumnRenamed("node", "doc_id"), ["set_a", "set_b", "doc_id"], "left_semi")
             .select(F.col("doc_id").alias("node"), "n_shingles", "signature"))
    pairs = materialize(spark, candidates(heads, percent / 100), "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = materialize(spark, shingle_sets(docs, size, wanted), "sets")
    best = pairs.where(F.col("alike") >= 0).groupBy("a").agg(F.max_by("b", "alike").alias("b"))
    hubs = pairs.where(F.col("alike") == HUB).select("a", "b")
    links = materialize(spark, confirm(best.union(hubs).distinct(), sets, percent), "links")
    joined = materialize(spark, connected_components(spark, links), "components")
    # Whatever candidate would still join two components is confirmed as well.
    for end in ("a", "b"):
        pairs = (pairs.join(joined.withColumnsRenamed({"node": end, "component": f"of_{end}"}), end, "left")
                 .withColumn(f"of_{end}", F.coalesce(f"of_{end}", end)))
    more = confirm(pairs.where("of_a <> of_b"), sets, percent)
    groups = connected_components(spark, links.union(more))

    named = (classes.join(groups, "node", "left")
             .select("set_a", "set_b", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    return signed.join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
