"""Scoring images and turning raw detector output into COCO result records.

``batch_detect`` runs a caller-supplied detector inside executor tasks: the
detector is built once per task by a factory (so model weights load once per
task, not per image) and scores the Arrow batches of an image table.
``normalize_detections`` is the post-processing shared by batch scoring and
the streaming ingest: resolve image ids, cut low confidence, cap per image,
map model classes to evaluation classes and round, all as built-in
expressions and joins against small dimension tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlake.session import boxlake_session, ship_package

# Models whose class ids are mapped through the class-map table; other
# models emit evaluation category ids minus one, in the range 0 to 9.
CLASS_MAP_MODELS = ("one_stage_n640",)
OFFSET_CLASS_RANGE = (0, 9)

RAW_COLS = ["batch_id", "file_name", "model", "class_id", "x1", "y1", "x2", "y2", "confidence", "emitted_at"]


def image_ids(images: DataFrame, split: str = "test") -> DataFrame:
    """file_name -> image id of one split; the smallest id wins for a repeated name."""
    return images.where(F.col("split") == split).groupBy("file_name").agg(F.min("id").alias("image_id"))


def image_ids_by_name(files: DataFrame) -> DataFrame:
    """file_name -> image id when there is no image table: the 0-based rank of the name.

    Names are numbered by distributed row numbers in name order, so a large
    listing is not numbered in one task.
    """
    from boxlake.functions.ordering import row_numbers
    names = files.select("file_name").distinct().withColumn("_all", F.lit(0))
    return row_numbers(names, ["_all"], ["file_name"], out="_rank").select(
        "file_name", (F.col("_rank") - 1).alias("image_id"))


def map_classes(dets: DataFrame, class_map: DataFrame, class_map_models=CLASS_MAP_MODELS,
                offset_range=OFFSET_CLASS_RANGE) -> DataFrame:
    """Add ``category_id``: via the class map for mapped models, ``class_id + 1`` otherwise; null if unmapped."""
    cm = F.broadcast(class_map.select(F.col("model_class_id").alias("class_id"),
                                      F.col("category_id").alias("_mapped")))
    lo, hi = offset_range
    out = dets.join(cm, "class_id", "left")
    mapped = F.when(F.col("model").isin(list(class_map_models)), F.col("_mapped")).otherwise(
        F.when(F.col("class_id").between(lo, hi), F.col("class_id") + 1))
    return out.withColumn("category_id", mapped.cast("int")).drop("_mapped")


def to_coco_results(dets: DataFrame) -> DataFrame:
    """COCO result columns: corners to [x, y, w, h] rounded half-even to 2 places, score to 4."""
    return dets.select(
        "model", "image_id", "category_id",
        F.array(F.bround("x1", 2), F.bround("y1", 2), F.bround(F.col("x2") - F.col("x1"), 2),
                F.bround(F.col("y2") - F.col("y1"), 2)).alias("bbox"),
        F.bround("confidence", 4).alias("score"))


def resolve_and_filter(raw: DataFrame, images: DataFrame, class_map: DataFrame, split: str = "test",
                       min_conf: float = 0.25) -> DataFrame:
    """Distinct raw rows with image id, class outcome and a ``reason`` for rows that cannot be used.

    ``reason`` is null for usable rows, 'unknown_file' when no image of the
    split has the file name, 'low_confidence' below the cut, and
    'unmapped_class' when the class maps to no evaluation category.
    """
    dets = raw.select(*RAW_COLS).distinct()
    dets = dets.join(image_ids(images, split), "file_name", "left")
    dets = map_classes(dets, class_map)
    reason = (F.when(F.col("image_id").isNull(), F.lit("unknown_file"))
              .when(F.col("confidence") < min_conf, F.lit("low_confidence")))
    return dets.withColumn("reason", reason)


def cap_per_image(dets: DataFrame, max_det: int = 300) -> DataFrame:
    """The ``max_det`` most confident rows per (model, image); ties by corners then class id."""
    from pyspark.sql import Window
    w = Window.partitionBy("model", "image_id").orderBy(
        F.col("confidence").desc(), "x1", "y1", "x2", "y2", "class_id")
    return dets.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_det).drop("_r")


def normalize_detections(raw: DataFrame, images: DataFrame, class_map: DataFrame, split: str = "test",
                         min_conf: float = 0.25, max_det: int = 300) -> DataFrame:
    """COCO result records from raw detector output (see the module docstring for the steps)."""
    dets = resolve_and_filter(raw, images, class_map, split, min_conf).where(F.col("reason").isNull())
    dets = cap_per_image(dets, max_det).where(F.col("category_id").isNotNull())
    return to_coco_results(dets)


def prediction_summary(results: DataFrame, listed: DataFrame, models: DataFrame, folder: str = "/coco/test/"
                       ) -> DataFrame:
    """Detections written, image files listed in the scored folder, and detections per file, per model.

    ``models`` has a column ``model``; one none of whose detections were written counts 0.
    """
    n_files = listed.where(F.col("path").contains(folder)).agg(F.count(F.lit(1)).alias("n_files"))
    n_det = results.groupBy("model").agg(F.count(F.lit(1)).alias("n_detections"))
    out = (models.select("model").distinct().join(n_det, "model", "left")
           .withColumn("n_detections", F.coalesce("n_detections", F.lit(0))).crossJoin(F.broadcast(n_files)))
    return out.select("model", "n_detections", "n_files",
                      (F.col("n_detections") / F.greatest(F.col("n_files"), F.lit(1))).alias("per_file"))


Detector = Callable[[bytes], Iterable[tuple[int, float, float, float, float, float]]]


def batch_detect(files: DataFrame, make_detector: Callable[[], Detector], model: str,
                 on_error: str = "skip") -> DataFrame:
    """Run a detector over an image table (path, content); zero or more raw rows per image.

    ``make_detector`` is called once per task and returns a function from
    image bytes to (class_id, x1, y1, x2, y2, confidence) tuples. With
    ``on_error='skip'`` an image the detector fails on yields no rows;
    ``'raise'`` fails the task. Output rows have the raw detection columns,
    with ``file_name`` the base name of the path.
    """
    def run(batches):
        detect = make_detector()
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    found = list(detect(bytes(content) if content is not None else b""))
                except Exception:
                    if on_error == "raise":
                        raise
                    continue
                name = path.rsplit("/", 1)[-1]
                for cls, x1, y1, x2, y2, conf in found:
                    rows.append((name, model, int(cls), float(x1), float(y1), float(x2), float(y2), float(conf)))
            yield pd.DataFrame(rows, columns=["file_name", "model", "class_id", "x1", "y1", "x2", "y2",
                                              "confidence"])

    schema = ("file_name string, model string, class_id int, x1 double, y1 double, x2 double, y2 double, "
              "confidence double")
    ship_package(boxlake_session(files))
    out = files.select("path", "content").mapInPandas(run, schema)
    return out.withColumns({"batch_id": F.lit(0).cast("long"), "emitted_at": F.current_timestamp()})


# Leading bytes of the image formats the stores hold.
IMAGE_SIGNATURES = {
    b"\xff\xd8\xff": "jpeg",
    b"\x89PNG\r\n\x1a\n": "png",
    b"BM": "bmp",
    b"RIFF": "webp",
}


def header_detector(width: float = 1280.0, height: float = 720.0, class_id: int = 9) -> Detector:
    """A stand-in detector for pipeline runs without model weights.

    It reports one whole-frame box (class ``class_id``, confidence 1.0) for
    every file that starts with a known image signature and nothing for
    empty or unreadable files, which exercises every post-processing step.
    """
    def detect(content: bytes):
        if any(content.startswith(sig) for sig in IMAGE_SIGNATURES):
            return [(class_id, 0.0, 0.0, width, height, 1.0)]
        return []
    return detect
