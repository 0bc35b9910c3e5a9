"""Frame labels as the training set of a one-stage detector: a text file per image, boxes relative to the frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlake.functions.geometry import FRAME_HEIGHT, FRAME_WIDTH
from boxlake.operators.prepare import FRAME_PATH, stored_files

LIGHT = "traffic light"
LIGHT_COLOURS = ["green", "red", "yellow"]


def latest_frames(frames: DataFrame, image_files: DataFrame) -> DataFrame:
    """The last record of each frame name and split, with ``has_file``."""
    files = stored_files(image_files.select("path"), FRAME_PATH, "frames").select(
        F.col("folder").alias("split"), F.col("fname").alias("name"), F.lit(True).alias("stored")).distinct()
    last = frames.groupBy("split", "name").agg(F.max("frame_pos").alias("frame_pos"))
    rows = frames.join(last, ["split", "name", "frame_pos"], "left_semi").dropDuplicates(["split", "name"])
    return rows.join(files, ["split", "name"], "left").select(
        "split", "name", "labels", F.coalesce("stored", F.lit(False)).alias("has_file"))


def relative_labels(frames: DataFrame, class_map: DataFrame, width: int = FRAME_WIDTH, height: int = FRAME_HEIGHT
                    ) -> DataFrame:
    """Every box label of the stored frames: class, centre and size as shares of the frame, and ``outcome``.

    Traffic lights are split by colour; any but the three known colours is
    ``tl_none``. Boxes are clipped to the frame. ``outcome`` is ``kept``,
    ``skipped_class`` or ``skipped_size``.
    """
    slim = F.arrays_zip(F.col("labels.category").alias("category"), F.col("labels.box2d").alias("box"),
                        F.col("labels.attributes.trafficLightColor").alias("colour"))
    rows = frames.where("has_file").select("split", "name", F.posexplode(slim).alias("label_pos", "l")).where(
        F.col("l.box").isNotNull())
    colour = F.when(F.col("l.colour").isin(LIGHT_COLOURS), F.col("l.colour")).otherwise("none")
    rows = rows.withColumn("class_name", F.when(F.col("l.category") == LIGHT, F.concat(F.lit("tl_"), colour))
                           .otherwise(F.col("l.category")))
    classes = class_map.groupBy(F.col("model_class_name").alias("class_name")).agg(
        F.min("model_class_id").alias("class_id"))
    rows = rows.join(F.broadcast(classes), "class_name", "left")

    def held(side: str, most: int):
        return F.when(F.col(f"l.box.{side}").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.col(f"l.box.{side}"))))

    x1, x2, y1, y2 = held("x1", width), held("x2", width), held("y1", height), held("y2", height)
    rows = rows.select("split", "name", "label_pos", "class_id", ((x1 + x2) / 2 / width).alias("cx"),
                       ((y1 + y2) / 2 / height).alias("cy"), ((x2 - x1) / width).alias("w"), ((y2 - y1) / height).alias("h"))
    some = F.coalesce((F.col("w") > 0) & (F.col("h") > 0), F.lit(False))
    return rows.withColumn("outcome", F.when(F.col("class_id").isNull(), "skipped_class").when(some, "kept")
                           .otherwise("skipped_size"))


def label_texts(frames: DataFrame, labels: DataFrame) -> DataFrame:
    """``split, file, text``: a line ``class_id cx cy w h`` per kept box; frames without boxes get an empty text.

    Files are named after the image without its extension; images that differ only there share one.
    """
    keys = ["split", F.regexp_replace("name", r"\.[^.]*$", "").alias("file")]
    line = F.concat_ws(" ", *[F.col(c).cast("string") for c in ("class_id", "cx", "cy", "w", "h")])
    lines = labels.where(F.col("outcome") == "kept").groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("name", "label_pos", F.concat(line, F.lit("\n")).alias("line")))).alias("l"))
    files = frames.where("has_file").select(*keys).distinct()
    return files.join(lines, ["split", "file"], "left").select(
        "split", "file", F.coalesce(F.array_join("l.line", ""), F.lit("")).alias("text"))


def conversion_report(frames: DataFrame, labels: DataFrame) -> DataFrame:
    """Per split: frames with and without a stored file, labels kept and labels dropped for their class or size."""
    files = frames.groupBy("split").agg(F.count_if("has_file").alias("frames_kept"),
                                        F.count_if(~F.col("has_file")).alias("frames_without_file"))
    outcomes = labels.groupBy("split").agg(*[F.count_if(F.col("outcome") == o).alias(o)
                                             for o in ("kept", "skipped_class", "skipped_size")])
    return files.join(outcomes, "split", "left").na.fill(0)
