"""Links between similar sets that share a hash bucket, and the groups that links form.

Nodes are whole numbers. A bucket may hold any share of all nodes, so its
members are not paired with each other. All are compared with one pivot.
Bounds on the similarity of the other pairs then rule out almost all of them
before they are made, and lose none that is similar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlake.llm.stages import arrow_stage, written

#: Bits of a filter sent to every task, whatever the number of values in it.
FILTER_BITS = 1 << 24


def value_filter(values: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size with one hashed bit set for each value of a bigint column."""
    bits = values.groupBy(F.expr(f"pmod({column}, {FILTER_BITS}) div 64").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, {FILTER_BITS}) % 64 as int))")).alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS >> 6, np.uint64)
    out[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def may_hold(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which unsigned values may be among those of the filter; never misses one."""
    slot = (values % np.uint64(FILTER_BITS)).astype(np.int64)
    return (bitmap[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1


def _overlap(batches):
    for batch in batches:
        bags = [[np.frombuffer(b, np.uint64) for b in batch.column(c).to_pylist()] for c in ("bag_a", "bag_b")]
        shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*bags, strict=True)], float)
        total = np.array([len(a) + len(b) for a, b in zip(*bags, strict=True)], float)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(shared / np.maximum(total - shared, 1))],
            ["a", "b", "similarity"])


def similarities(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Exact Jaccard similarity of each pair (a, b); ``bags`` holds each node's sorted distinct 64-bit elements."""
    joined = (pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
              .join(bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b"))
    return arrow_stage(joined.select("a", "b", "bag_a", "bag_b"), _overlap, "a bigint, b bigint, similarity double")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket, node, pivot`` for each bucket of two or more nodes.

    ``nodes`` has columns ``node`` and ``buckets`` (array of bigint). A bucket's
    pivot is the node that meets the most others over all its buckets: of a text
    and its many edited copies, the text itself.
    """
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = written(entries.join(sizes, "bucket"), "shared-buckets")
    central = met.groupBy("node").agg(F.sum("n").alias("meets"))
    pivots = met.join(central, "node").groupBy("bucket").agg(
        F.max(F.struct("meets", (-F.col("node")).alias("node"))).alias("top"))
    return met.join(pivots, "bucket").select("bucket", "node", (-F.col("top.node")).alias("pivot"))


def _elements(batches):
    for batch in batches:
        bags = [np.frombuffer(b, np.int64) for b in batch.column("bag").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("node").to_numpy(), [len(b) for b in bags])),
             pa.array(np.concatenate(bags) if bags else np.zeros(0, np.int64))], ["node", "element"])


def shareable(nodes: DataFrame, bags: DataFrame) -> DataFrame:
    """``node, size, common``: the size of each node's bag, and how much of it any other of the nodes also has."""
    own = bags.join(nodes, "node")
    alone = (arrow_stage(own.select("node", "bag"), _elements, "node bigint, element bigint").groupBy("element")
             .agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n")).where("n = 1")
             .groupBy("node").agg(F.count(F.lit(1)).alias("alone")))
    return own.select("node", F.expr("octet_length(bag) div 8").alias("size")).join(alone, "node", "left").select(
        "node", "size", F.expr("size - coalesce(alone, 0)").alias("common"))


def similar_links(members: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) with similarity ``least`` or more that connect all nodes which such pairs connect within buckets.

    Members similar to their pivot are linked through it, which already joins
    most of them into groups. Then members of different groups are compared,
    except where that can't succeed: the pair's distances to the pivot differ by
    more than a similar pair's distance (the triangle inequality), or too much of
    one bag is found in no other bag. A pair is made in the first bucket it shares.
    """
    judged = written(similarities(members.where("node != pivot").select(F.col("node").alias("a"),
                                                                       F.col("pivot").alias("b")).distinct(), bags),
                     "pivot-pairs")
    linked = judged.where(F.col("similarity") >= least).select("a", "b")
    near = written(
        members.where("node != pivot")
        .join(judged.select(F.col("a").alias("node"), F.col("b").alias("pivot"), "similarity"), ["node", "pivot"])
        .join(groups(linked), "node", "left")
        .select("bucket", "node", "similarity", F.coalesce("root", "node").alias("root")), "bucket-members")
    mixed = near.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    near = near.join(mixed.select("bucket"), "bucket")
    own = near.groupBy("node").agg(F.collect_set("bucket").alias("own"))
    near = written(near.join(shareable(own.select("node"), bags), "node").join(own, "node")
                   .where(F.expr(f"common >= {least} * size")), "open-members")
    shared = "least(x.common, y.common)"
    rest = (near.where(F.col("similarity") < least).alias("x").join(near.alias("y"), F.expr(
        f"x.bucket = y.bucket and x.root != y.root and (y.similarity >= {least} or x.node < y.node) "
        f"and abs(x.similarity - y.similarity) <= {1 - least} + 1e-9 "
        f"and {shared} >= {least} * (x.size + y.size - {shared}) "
        "and x.bucket = array_min(array_intersect(x.own, y.own))"))
        .select(F.expr("least(x.node, y.node)").alias("a"), F.expr("greatest(x.node, y.node)").alias("b")))
    return linked.unionByName(similarities(rest, bags).where(F.col("similarity") >= least).select("a", "b"))


def groups(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each linked node reaches. Nodes without links are left out.

    Every round hangs each node's neighbours on its smallest neighbour, first
    the larger ones and then the smaller ones, until all hang on a root. The
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
                    .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
