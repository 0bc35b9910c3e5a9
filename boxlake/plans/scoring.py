"""Scoring and review jobs: detector output to COCO results, outcome tags and review material."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.operators import calibration, coco
from boxlake.operators import inference as I
from boxlake.operators import matching as M
from boxlake.operators import outcomes as O
from boxlake.operators import review as R
from boxlake.session import work_folder
from boxlake.sources import files as FS
from boxlake.sources.coco_json import read_coco_results, write_coco_results
from boxlake.sources.tables import read_table

REVIEW_MODEL = "transformer_m640"
#: Order of results in a written file: by image, the best first.
RESULT_ORDER = ["image_id", "rank", "category_id", "bbox"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def normalize_detector_output(spark: SparkSession, root: str) -> DataFrame:
    return I.normalize_detections(_t(spark, root, "detections"), _t(spark, root, "images"),
                                  _t(spark, root, "class_map"))


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.prediction_summary(normalize_detector_output(spark, root), FS.list_images(_t(spark, root, "image_files")),
                                _t(spark, root, "detections"))


def score_image_folder(spark: SparkSession, root: str, folder: str = "/coco/test/", model: str = "header_check",
                       make_detector=I.header_detector, out: str | None = None) -> DataFrame:
    """Score every image file of one store folder and write the detections as COCO results.

    Defaults to the stand-in header detector, which needs no weights; pass a
    real detector factory to score with a model.
    """
    files = FS.list_images(_t(spark, root, "image_files")).where(F.col("path").contains(folder)).select("path") \
        .join(_t(spark, root, "image_files").select("path", "content"), "path")
    raw = I.batch_detect(files, make_detector, model)
    split = folder.strip("/").split("/")[-1]
    results = I.normalize_detections(raw, _t(spark, root, "images"), _t(spark, root, "class_map"), split=split)
    if out:
        write_coco_results(results.withColumn("rank", -F.col("score")), out, [model], RESULT_ORDER)
    return results


def _gt(spark, root):
    return M.gt_boxes(_t(spark, root, "annotations"), _t(spark, root, "images"))


def _preds(spark, root):
    return M.pred_boxes(_t(spark, root, "predictions"), _t(spark, root, "images"))


def tag_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return O.tag_outcomes(_gt(spark, root), _preds(spark, root))


def calibrate_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For each model and score, the probability that a detection with that score is right.

    With ``out``, every prediction is written there with its probability as score,
    as one JSON array per model, and ``{out}/report`` holds the squared errors
    before and after. Predictions paired with a crowd region don't count as right or wrong.
    """
    gt, preds = _gt(spark, root), _preds(spark, root)
    tags = O.tag_outcomes(gt, preds, modes=["classwise"]).where("kind = 'pred'")
    crowds = gt.where("iscrowd != 0").select(F.col("gt_pos").alias("partner_pos"), F.lit(True).alias("crowd"))
    hit = F.when(F.col("crowd").isNull(), (F.col("outcome") == "tp").cast("int")).alias("hit")
    judged = preds.join(tags.join(crowds, "partner_pos", "left").select("model", F.col("pos").alias("pred_pos"), hit),
                        ["model", "pred_pos"])
    levels = calibration.calibrate(judged.select("model", "score", "hit"))
    if out:
        levels = levels.persist(StorageLevel.MEMORY_AND_DISK)
        results = preds.join(levels.select("model", "score", "probability"), ["model", "score"]).select(
            "model", "pred_pos", "image_id", F.col("pred_category").alias("category_id"),
            F.array("px", "py", "pw", "ph").alias("bbox"), F.col("probability").alias("score"))
        write_coco_results(results, out, [r["model"] for r in M.model_list(preds).collect()], ["pred_pos"])
        calibration.squared_errors(levels).write.mode("overwrite").json(f"{out}/report")
    return levels.where("n > 0")


def outcome_confusion(spark: SparkSession, root: str) -> DataFrame:
    return O.outcome_confusion(tag_outcomes(spark, root), _t(spark, root, "categories"))


def detection_report(spark: SparkSession, root: str) -> DataFrame:
    return O.detection_report(tag_outcomes(spark, root), _t(spark, root, "categories"))


def outcome_map(spark: SparkSession, root: str) -> DataFrame:
    return O.outcome_map(_gt(spark, root), _preds(spark, root))


def coco_matches(spark: SparkSession, root: str) -> DataFrame:
    """COCO matching outcome of every ranked prediction at each IoU level and area range."""
    gt = _gt(spark, root)
    dets = coco.match_detections(gt, M.pred_boxes(_t(spark, root, "predictions"), _t(spark, root, "images"),
                                                  positive=True))
    return coco.outcome_rows(dets)


def enrich_review_samples(spark: SparkSession, root: str, model: str = REVIEW_MODEL,
                          out: str | None = None) -> DataFrame:
    """Review documents of the valid images; with ``out`` they are stored with per-image outcome counts."""
    docs = R.review_documents(_t(spark, root, "images"), _t(spark, root, "annotations"),
                              _t(spark, root, "predictions"), _t(spark, root, "categories"),
                              _t(spark, root, "frames"), model)
    if out:
        tags = O.tag_outcomes(_gt(spark, root), _preds(spark, root).where(F.col("model") == model), modes=["classwise"])
        docs.write.mode("overwrite").parquet(f"{out}/documents")
        O.image_outcome_counts(tags).write.mode("overwrite").parquet(f"{out}/image_outcomes")
    return docs


def review_samples(spark: SparkSession, root: str, model: str = REVIEW_MODEL, n: int = 10,
                   min_score: float = 0.3) -> DataFrame:
    return R.review_samples(_t(spark, root, "images"), _t(spark, root, "annotations"),
                            _t(spark, root, "predictions"), _t(spark, root, "categories"),
                            _t(spark, root, "image_files"), model, n, min_score)


def run_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each model's normalised results as one JSON array, and return the run summary of what was written."""
    out = out or work_folder(spark, "results")
    models = [r["model"] for r in _t(spark, root, "detections").select("model").distinct().collect()]
    write_coco_results(normalize_detector_output(spark, root).withColumn("rank", -F.col("score")), out, models,
                       RESULT_ORDER)
    return I.prediction_summary(read_coco_results(spark, out, models), FS.list_images(_t(spark, root, "image_files")),
                                _t(spark, root, "detections"))
