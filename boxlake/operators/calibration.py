"""Scores turned into the probability that a detection is right, by isotonic regression per model."""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlake.functions.ordering import with_key_buckets
from boxlake.session import ship_package

POOLED = "model string, score double, n bigint, n_tp bigint, block double, probability double"


def pool_levels(levels: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring scores until the share of hits rises from block to block.

    ``block`` is the lowest score of a row's block. Shares are compared as whole
    numbers, so rounding never decides. Scores without counted detections go
    with a neighbour.
    """
    levels = levels.sort_values("score", ignore_index=True)
    blocks: list[tuple[int, int, int]] = []
    for n, hits in zip(levels["n"].tolist(), levels["n_tp"].tolist(), strict=True):
        size = 1
        while blocks and blocks[-1][1] * n >= hits * blocks[-1][0]:
            before = blocks.pop()
            n, hits, size = n + before[0], hits + before[1], size + before[2]
        blocks.append((n, hits, size))
    first, out = 0, {"block": [], "probability": []}
    for n, hits, size in blocks:
        out["block"] += [levels["score"][first]] * size
        out["probability"] += [hits / n if n else None] * size
        first += size
    return levels[["model", "score", "n", "n_tp"]].assign(**out)


def calibrate(judged: DataFrame) -> DataFrame:
    """``model, score, n, n_tp, probability`` of each score that occurs.

    ``judged`` has one row per detection: ``model, score, hit``, where ``hit`` is
    null if the detection doesn't count. The probability never falls as the score
    rises and is as close to the hits as such a function can be (least squares).

    Scores that are pooled within a range of scores stay together in the whole, so
    ranges are pooled in parallel first. What is left for the one task per
    model is a list of blocks with different, rising shares of hits. Of N
    detections there are at most about N ** (2 / 3) such blocks.
    """
    spark = judged.sparkSession
    ship_package(spark)
    levels = judged.groupBy("model", "score").agg(
        F.count("hit").alias("n"), F.coalesce(F.sum("hit"), F.lit(0)).cast("long").alias("n_tp"))
    levels = levels.persist(StorageLevel.MEMORY_AND_DISK)
    ranges = with_key_buckets(levels, ["model", "score"], int(spark.conf.get("spark.sql.shuffle.partitions")))
    local = ranges.groupBy("model", "_bucket").applyInPandas(lambda rows: pool_levels(rows), POOLED)
    blocks = local.groupBy("model", F.col("block").alias("score")).agg(F.sum("n").alias("n"), F.sum("n_tp").alias("n_tp"))
    pooled = blocks.groupBy("model").applyInPandas(lambda rows: pool_levels(rows), POOLED)
    return local.drop("probability").join(pooled.select("model", F.col("score").alias("block"), "probability"),
                                          ["model", "block"]).drop("block")


def squared_errors(levels: DataFrame) -> DataFrame:
    """Per model, the mean squared difference between hits and scores, before and after calibration."""
    def total(value):
        return F.sum(F.col("n") * value * value - 2 * F.col("n_tp") * value + F.col("n_tp")) / F.sum("n")

    return levels.where("n > 0").groupBy("model").agg(
        F.sum("n").alias("n"), total(F.col("score")).alias("before"), total(F.col("probability")).alias("after"))
