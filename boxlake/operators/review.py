"""Browsable review material: per-image documents and the most-predicted sample images."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from boxlake.operators.prepare import COCO_PATH, attach_scene_attributes, stored_files
from boxlake.session import boxlake_session, ship_package


def _relative(bbox, width, height):
    rel = F.array(F.get(bbox, 0) / width, F.get(bbox, 1) / height, F.get(bbox, 2) / width, F.get(bbox, 3) / height)
    return rel, F.bround(F.get(rel, 2) * F.get(rel, 3), 6)


def review_documents(images: DataFrame, annotations: DataFrame, predictions: DataFrame, categories: DataFrame,
                     frames: DataFrame, model: str, split: str = "valid") -> DataFrame:
    """One document per image of the split: scene attributes, GT and one model's predictions.

    Boxes are relative to the image size; labels are class names ('unknown'
    for an id not in categories). Lists keep file order and are empty, not
    null, when an image has no boxes.
    """
    imgs = images.where(F.col("split") == split).select("id", "file_name", "width", "height")
    scene = attach_scene_attributes(images, frames, split, unmatched=None).select(
        "id", "weather", "scene", "timeofday")
    names = F.broadcast(categories.select(F.col("id").alias("category_id"), "name"))
    size = imgs.select(F.col("id").alias("image_id"), "width", "height")
    label = F.coalesce(F.col("name"), F.lit("unknown"))

    gt = (annotations.where((F.col("split") == split) & F.col("bbox").isNotNull())
          .join(size, "image_id").join(names, "category_id", "left"))
    rel, area = _relative(F.col("bbox"), F.col("width"), F.col("height"))
    gt = gt.groupBy("image_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("gt_pos").alias("_pos"), label.alias("label"), rel.alias("bounding_box"),
        area.alias("bbox_area")))).alias("_gt"))
    pr = (predictions.where((F.col("model") == model) & F.col("bbox").isNotNull())
          .join(size, "image_id").join(names, "category_id", "left"))
    pr = pr.groupBy("image_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("pred_pos").alias("_pos"), label.alias("label"), rel.alias("bounding_box"),
        F.col("score").alias("confidence"), area.alias("bbox_area")))).alias("_pr"))
    docs = imgs.join(scene, "id", "left").join(gt, imgs["id"] == gt["image_id"], "left").drop("image_id") \
        .join(pr, imgs["id"] == pr["image_id"], "left")
    gt_t = "array<struct<label:string,bounding_box:array<double>,bbox_area:double>>"
    pr_t = "array<struct<label:string,bounding_box:array<double>,confidence:double,bbox_area:double>>"
    return docs.select(
        "id", "file_name", "weather", "scene", "timeofday",
        F.coalesce(F.transform("_gt", lambda s: F.struct(s["label"].alias("label"),
                                                         s["bounding_box"].alias("bounding_box"),
                                                         s["bbox_area"].alias("bbox_area"))),
                   F.array().cast(gt_t)).alias("ground_truth"),
        F.coalesce(F.transform("_pr", lambda s: F.struct(s["label"].alias("label"),
                                                         s["bounding_box"].alias("bounding_box"),
                                                         s["confidence"].alias("confidence"),
                                                         s["bbox_area"].alias("bbox_area"))),
                   F.array().cast(pr_t)).alias("predictions"))


@pandas_udf(StringType())
def _score_text(score: pd.Series) -> pd.Series:
    # Two decimals exactly as Python formats a float (correctly rounded from its binary value).
    return score.map(lambda v: None if v is None or pd.isna(v) else f"{v:.2f}")


def review_samples(images: DataFrame, annotations: DataFrame, predictions: DataFrame, categories: DataFrame,
                   image_files: DataFrame, model: str, n: int = 10, min_score: float = 0.3,
                   split: str = "valid") -> DataFrame:
    """The n stored images with most predictions, with their GT and confident predictions captioned.

    Counting is a map-side combined aggregation; the top n is a global
    limit over one row per image, so only n rows meet in the final task.
    """
    stored = stored_files(image_files, COCO_PATH, "coco").where(F.col("folder") == split).select(
        F.col("fname").alias("file_name")).distinct()
    cands = images.where(F.col("split") == split).join(stored, "file_name", "left_semi").select(
        F.col("id").alias("image_id"))
    preds = predictions.where(F.col("model") == model)
    counts = preds.groupBy("image_id").agg(F.count(F.lit(1)).alias("_n"), F.min("pred_pos").alias("_first"))
    ranked = cands.join(counts, "image_id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    top = ranked.orderBy(F.col("_n").desc(), F.col("_first").asc_nulls_last(), "image_id").limit(n)
    # The window sees only the n rows left by the limit.
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(
        F.col("_n").desc(), F.col("_first").asc_nulls_last(), "image_id")).cast("int")).select("image_id", "rank")
    ship_package(boxlake_session(images))
    names = F.broadcast(categories.select(F.col("id").alias("category_id"), "name"))
    name = F.coalesce(F.col("name"), F.lit("?"))
    gt = (annotations.where(F.col("split") == split).join(F.broadcast(top), "image_id").join(names, "category_id", "left")
          .select("rank", "image_id", F.lit("gt").alias("kind"), F.col("gt_pos").alias("pos"), "bbox",
                  F.concat(F.lit("GT:"), name).alias("caption")))
    pr = (preds.where(F.col("score") >= min_score).join(F.broadcast(top), "image_id").join(names, "category_id", "left")
          .select("rank", "image_id", F.lit("pred").alias("kind"), F.col("pred_pos").alias("pos"), "bbox",
                  F.concat(F.lit("P:"), name, F.lit(" "), _score_text("score")).alias("caption")))
    return gt.unionByName(pr)
