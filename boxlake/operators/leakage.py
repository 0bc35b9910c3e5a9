"""Evaluation images that also stand in a training set, by name or by content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlake.operators.prepare import COCO_PATH, FRAME_PATH

TRAINING_SETS = ["frames/train", "coco/train"]
EVALUATION_SETS = ["frames/val", "coco/valid", "coco/test"]


def image_sets(frames: DataFrame, images: DataFrame) -> DataFrame:
    """The distinct image names of each set: ``image_set, name``."""
    names = frames.select(F.concat(F.lit("frames/"), "split").alias("image_set"), "name").unionByName(
        images.select(F.concat(F.lit("coco/"), "split").alias("image_set"), F.col("file_name").alias("name")))
    return names.where(F.col("image_set").isin(TRAINING_SETS + EVALUATION_SETS)).distinct()


def content_prints(image_files: DataFrame) -> DataFrame:
    """``image_set, name, print``: a SHA-256 of each stored file that isn't empty, made where the file is read."""
    printed = image_files.where(F.octet_length("content") > 0).select("path", F.sha2("content", 256).alias("print"))
    where = {name: F.regexp_extract("path", pattern, 1) for name, pattern in (("frames", FRAME_PATH), ("coco", COCO_PATH))}
    image_set = F.when(where["frames"] != "", F.concat(F.lit("frames/"), where["frames"])).when(
        where["coco"] != "", F.concat(F.lit("coco/"), where["coco"]))
    return printed.select(image_set.alias("image_set"), F.substring_index("path", "/", -1).alias("name"), "print").where(
        F.col("image_set").isNotNull())


def leaked_images(sets: DataFrame, prints: DataFrame) -> DataFrame:
    """``train_set, eval_set, name, same_name, same_content, train_name`` of each leaked image and training set.

    ``train_name`` is the image's counterpart: the one of its own name, or else
    the first by name with the same content.
    """
    stored = sets.join(prints, ["image_set", "name"])
    training = F.col("image_set").isin(TRAINING_SETS)
    by_name = sets.where(training).select(F.col("image_set").alias("train_set"), "name", F.col("name").alias("twin"))
    by_content = stored.where(training).groupBy(F.col("image_set").alias("train_set"), "print").agg(
        F.min("name").alias("twin"))
    own = sets.where(F.col("image_set").isin(EVALUATION_SETS)).withColumnRenamed("image_set", "eval_set")
    own_files = stored.where(F.col("image_set").isin(EVALUATION_SETS)).withColumnRenamed("image_set", "eval_set")
    keys = ["train_set", "eval_set", "name"]
    hits = own.join(by_name, "name").select(*keys, F.col("twin").alias("named"), F.lit(None).cast("string").alias("alike"))
    hits = hits.unionByName(own_files.join(by_content, "print").select(
        *keys, F.lit(None).cast("string").alias("named"), F.col("twin").alias("alike")))
    found = hits.groupBy(*keys).agg(F.max("named").alias("named"), F.min("alike").alias("alike"))
    return found.select(*keys, F.col("named").isNotNull().alias("same_name"), F.col("alike").isNotNull().alias("same_content"),
                        F.coalesce("named", "alike").alias("train_name"))


def leakage_counts(sets: DataFrame, leaked: DataFrame) -> DataFrame:
    """One row per training and evaluation set with the numbers and share of leaked images."""
    pairs = sets.sparkSession.createDataFrame([(t, e) for t in TRAINING_SETS for e in EVALUATION_SETS],
                                              "train_set string, eval_set string")
    sizes = sets.groupBy(F.col("image_set").alias("eval_set")).agg(F.count(F.lit(1)).alias("n_images"))
    counts = leaked.groupBy("train_set", "eval_set").agg(
        F.count_if("same_name").alias("same_name"), F.count_if("same_content").alias("same_content"),
        F.count(F.lit(1)).alias("leaked"))
    out = pairs.join(sizes, "eval_set", "left").join(counts, ["train_set", "eval_set"], "left").na.fill(0)
    share = F.when(F.col("n_images") > 0, F.col("leaked") / F.col("n_images")).otherwise(0.0)
    return out.select("train_set", "eval_set", "n_images", "same_name", "same_content", "leaked", share.alias("share"))
