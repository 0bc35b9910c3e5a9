"""Repairing a COCO dataset: boxes are clipped, and records that can't be trained on get a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlake.operators.prepare import EVAL_CATEGORY_IDS


def repeated_records(annotations: DataFrame) -> DataFrame:
    """(split, gt_pos) of records that equal an earlier one of their split in every other column.

    Only a hash of each record is shuffled at first. Whole records, with their
    long polygons, are compared just where hashes meet.
    """
    content = [c for c in annotations.columns if c != "gt_pos"]
    hashed = annotations.withColumn("_hash", F.xxhash64(*content))
    met = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    alike = hashed.join(met, "_hash", "left_semi")
    first = alike.groupBy(*content).agg(F.min("gt_pos").alias("_first"), F.collect_list("gt_pos").alias("_all"))
    return first.select("split", F.explode(F.array_except("_all", F.array("_first"))).alias("gt_pos"))


def judge_annotations(annotations: DataFrame, images: DataFrame) -> DataFrame:
    """Every record with ``reason`` (null where it is kept) and ``clipped``, its box within the image.

    Reasons, the first that applies: ``orphan`` (no such image in the split),
    ``no_box``, ``unknown_class``, ``empty_box`` (nothing within the image) and
    ``repeat`` (equals an earlier record in everything but its position).
    """
    sizes = images.groupBy("split", F.col("id").alias("image_id")).agg(
        F.min(F.struct("width", "height")).alias("_image"))
    repeats = repeated_records(annotations).withColumn("_repeat", F.lit(True))
    rows = annotations.join(sizes, ["split", "image_id"], "left").join(repeats, ["split", "gt_pos"], "left")
    x, y, w, h = (F.get("bbox", i) for i in range(4))
    left, top = F.greatest(x, F.lit(0.0)), F.greatest(y, F.lit(0.0))
    rows = rows.withColumn("clipped", F.when(F.col("bbox").isNotNull() & F.col("_image").isNotNull(), F.array(
        left, top, F.least(x + w, F.col("_image.width")) - left, F.least(y + h, F.col("_image.height")) - top)))
    some = (F.get("clipped", 2) > 0) & (F.get("clipped", 3) > 0)
    reason = (F.when(F.col("_image").isNull(), "orphan").when(F.col("bbox").isNull(), "no_box")
              .when(~F.coalesce(F.col("category_id").between(*EVAL_CATEGORY_IDS), F.lit(False)), "unknown_class")
              .when(~F.coalesce(some, F.lit(False)), "empty_box").when(F.col("_repeat"), "repeat"))
    return rows.select(*annotations.columns, reason.alias("reason"), "clipped")


def repaired(judged: DataFrame) -> DataFrame:
    """The kept records, with their clipped boxes and the areas of these."""
    return judged.where(F.col("reason").isNull()).withColumns(
        {"bbox": F.col("clipped"), "area": F.get("clipped", 2) * F.get("clipped", 3)}).drop("reason", "clipped")
