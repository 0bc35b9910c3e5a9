"""Why a detector missed an object: the likely cause of each miss, from all overlaps of its box in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlake.functions.geometry import size_bucket
from boxlake.operators.matching import candidate_pairs, greedy_match

#: Causes from the most to the least telling; a miss without any overlap is undetected.
CAUSES = ["shared", "misclassified", "low_score", "mislocated", "undetected"]


def diagnose_misses(gt: DataFrame, preds: DataFrame, boxes: DataFrame, models: DataFrame, scenes: DataFrame,
                    min_score: float = 0.25, iou: float = 0.5, least_iou: float = 0.1) -> DataFrame:
    """One row per model and missed object, with its cause, size and scene.

    An object is missed if no confident prediction (score ``min_score`` or more,
    among ``preds``) of its class is paired with it. Its cause is the first that
    any of ``boxes`` (predictions of positive size) gives: ``shared``, a
    confident box of its class on it was paired with another object;
    ``misclassified``, an unpaired confident box of another class is on it;
    ``low_score``, a box of its class on it isn't confident; ``mislocated``, a
    confident box of its class only touches it; else ``undetected``.
    """
    pairs = greedy_match(gt, preds.where(F.col("score") >= min_score), iou, "score", True).select(
        "model", "gt_pos", "pred_pos")
    objects = gt.where(F.col("iscrowd") == 0)
    missed = objects.crossJoin(F.broadcast(models)).join(pairs.select("model", "gt_pos"), ["model", "gt_pos"], "left_anti")
    near = candidate_pairs(objects, boxes, least_iou).join(
        pairs.select("model", "pred_pos", F.lit(True).alias("paired")), ["model", "pred_pos"], "left")
    sure, same, on = F.col("score") >= min_score, F.col("pred_category") == F.col("gt_category"), F.col("iou") >= iou
    cause = (F.when(sure & same & on, 0).when(sure & ~same & on & F.col("paired").isNull(), 1)
             .when(~sure & same & on, 2).when(sure & same, 3))
    causes = near.groupBy("model", "gt_pos").agg(F.min(cause).alias("cause"))
    name = F.get(F.array(*[F.lit(c) for c in CAUSES]), F.coalesce("cause", F.lit(len(CAUSES) - 1)))
    out = missed.join(causes, ["model", "gt_pos"], "left").join(
        scenes.select(F.col("id").alias("image_id"), "weather", "scene", "timeofday"), "image_id", "left")
    return out.select("model", "gt_pos", "image_id", F.col("gt_category").alias("category_id"), name.alias("cause"),
                      size_bucket(F.col("gt_area")).alias("size"), "weather", "scene", "timeofday")


def miss_counts(misses: DataFrame) -> DataFrame:
    """Misses per model and cause, for each class, size and scene value: ``model, cause, attribute, value, n``."""
    attributes = ["category_id", "size", "weather", "scene", "timeofday"]
    rows = misses.select("model", "cause", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])).alias("a"))
    return rows.groupBy("model", "cause", "a.attribute", "a.value").agg(F.count(F.lit(1)).alias("n"))
