"""Evaluation jobs over a dataset folder: detector predictions scored against the valid split."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxlake.functions.ordering import row_numbers
from boxlake.operators import agreement, coco
from boxlake.operators import diagnostics as D
from boxlake.operators import matching as M
from boxlake.operators import misses, significance
from boxlake.operators.prepare import attach_scene_attributes
from boxlake.session import work_folder
from boxlake.sources.coco_json import read_coco_results, write_coco_results
from boxlake.sources.tables import read_table

SPLIT = "valid"
SLICE_ATTRIBUTES = ["weather", "scene", "timeofday"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _gt(spark, root) -> DataFrame:
    return M.gt_boxes(_t(spark, root, "annotations"), _t(spark, root, "images"), SPLIT)


def _preds(spark, root, **kw) -> DataFrame:
    return M.pred_boxes(_t(spark, root, "predictions"), _t(spark, root, "images"), SPLIT, **kw)


def _models(spark, root) -> DataFrame:
    """Every model with predictions, usable or not: each gets a result."""
    return M.model_list(_t(spark, root, "predictions"))


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    """One model's COCO results per model: unknown image ids rejected, area and 1-based id added."""
    preds = _t(spark, root, "predictions")
    ids = _t(spark, root, "images").where(F.col("split") == SPLIT).select(F.col("id").alias("image_id")).distinct()
    kept = preds.join(ids, "image_id", "left_semi")
    rejected = preds.join(ids, "image_id", "left_anti").groupBy("model").agg(F.count(F.lit(1)).alias("n_rejected"))
    numbered = row_numbers(kept, ["model"], ["pred_pos"], out="id")
    out = numbered.join(F.broadcast(rejected), "model", "left")
    return out.select("model", F.col("id").cast("long"), "image_id", "category_id", "bbox", "score",
                      (F.get("bbox", 2) * F.get("bbox", 3)).alias("area"),
                      F.coalesce("n_rejected", F.lit(0).cast("long")).alias("n_rejected"))


def export_coco_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each model's usable predictions as one JSON array under ``out``, and return them as read back.

    Usable are those that the COCO evaluation accepts: with a score and a box of
    some size, on a valid image. ``{out}/report`` holds the numbers written and rejected per model.
    """
    out = out or work_folder(spark, "coco-results")
    preds = _t(spark, root, "predictions")
    images = _t(spark, root, "images").where(F.col("split") == SPLIT).select(F.col("id").alias("image_id")).distinct()
    usable = preds.where(F.col("score").isNotNull() & (F.get("bbox", 2) > 0) & (F.get("bbox", 3) > 0)).join(
        images, "image_id", "left_semi")
    report = (preds.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
              .join(usable.groupBy("model").agg(F.count(F.lit(1)).alias("n_written")), "model", "left").na.fill(0)
              .select("model", "n_written", (F.col("n") - F.col("n_written")).alias("n_rejected")))
    counts = report.collect()  # one row per model
    models = [r["model"] for r in counts]
    write_coco_results(usable, out, models, ["pred_pos"])
    spark.createDataFrame(counts, report.schema).write.mode("overwrite").json(f"{out}/report")
    return read_coco_results(spark, out, models)


def pairwise_iou(spark: SparkSession, root: str) -> DataFrame:
    return M.pairwise_iou(_gt(spark, root), _preds(spark, root, need_score=False))


def greedy_matches(spark: SparkSession, root: str, iou: float = 0.5, order: str = "score") -> DataFrame:
    return M.greedy_outcomes(_gt(spark, root), _preds(spark, root), iou, order, models=_models(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return D.confusion_matrix(_gt(spark, root), _preds(spark, root), _t(spark, root, "categories"),
                              models=_models(spark, root))


def f1_sweep(spark: SparkSession, root: str) -> DataFrame:
    return D.f1_sweep(_gt(spark, root), _preds(spark, root), models=_models(spark, root))


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    return D.best_threshold(f1_sweep(spark, root))


def image_error_counts(spark: SparkSession, root: str, min_score: float = 0.25) -> DataFrame:
    return D.image_error_counts(_gt(spark, root), _preds(spark, root), _t(spark, root, "images"), SPLIT, min_score,
                                models=_models(spark, root))


def hard_images(spark: SparkSession, root: str, min_fn: int = 10) -> DataFrame:
    return D.hard_images(image_error_counts(spark, root), _t(spark, root, "images"), SPLIT, min_fn)


def diagnose_misses(spark: SparkSession, root: str, min_score: float = 0.25, out: str | None = None) -> DataFrame:
    """The likely cause of every object each model misses; with ``out``, counts by class, size and scene go there."""
    scenes = attach_scene_attributes(_t(spark, root, "images"), _t(spark, root, "frames"), SPLIT)
    found = misses.diagnose_misses(_gt(spark, root), _preds(spark, root), _preds(spark, root, positive=True),
                                   _models(spark, root), scenes, min_score)
    if out:
        misses.miss_counts(found).write.mode("overwrite").json(out)
    return found


def _valid_ids(spark, root) -> DataFrame:
    return _t(spark, root, "images").where(F.col("split") == SPLIT).select(F.col("id").alias("image_id")).distinct()


def gt_vs_pred_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every GT record and prediction row of valid images counts, whatever its box or score."""
    ids = _valid_ids(spark, root)
    gt = (_t(spark, root, "annotations").where(F.col("split") == SPLIT).join(ids, "image_id", "left_semi")
          .select(F.col("category_id").alias("gt_category")))
    preds = (_t(spark, root, "predictions").join(ids, "image_id", "left_semi")
             .select("model", F.col("category_id").alias("pred_category")))
    return D.gt_vs_pred_counts(gt, preds, _t(spark, root, "categories"), _models(spark, root))


def size_distribution(spark: SparkSession, root: str) -> DataFrame:
    gt = M.gt_boxes(_t(spark, root, "annotations").withColumn("bbox", F.coalesce("bbox", F.array())),
                    _t(spark, root, "images"), SPLIT)
    return D.size_distribution(gt, _t(spark, root, "categories"))


# ---------------------------------------------------------------------------
# COCO box evaluation
# ---------------------------------------------------------------------------

#: What the AP values at 100 detections need, and what those over all areas do.
AT_100 = {"caps": [100]}
ALL_AREAS = {"areas": [0], "caps": [100]}


def _accumulation(spark, root, min_score: float | None = None, **parts) -> DataFrame:
    acc, _ = coco.evaluate(_gt(spark, root), _preds(spark, root, positive=True, min_score=min_score),
                           models=_models(spark, root), **parts)
    return acc


def _per_class(spark, root, min_score: float | None = None, **parts) -> DataFrame:
    return coco.per_class_metrics(_accumulation(spark, root, min_score, **parts), ["model"])


def evaluate_detector(spark: SparkSession, root: str, min_score: float | None = None) -> DataFrame:
    return coco.summary_metrics(_per_class(spark, root, min_score), ["model"])


def per_class_ap(spark: SparkSession, root: str) -> DataFrame:
    return D.per_class_ap(_per_class(spark, root, **AT_100), _t(spark, root, "categories"), _gt(spark, root))


def metrics_by_size(spark: SparkSession, root: str) -> DataFrame:
    return D.metrics_by_size(coco.summary_metrics(_per_class(spark, root, areas=[1, 2, 3], caps=[100]), ["model"]))


def pr_curves(spark: SparkSession, root: str) -> DataFrame:
    return D.pr_curves(_accumulation(spark, root, levels=[0], **ALL_AREAS))


def precision_accumulation(spark: SparkSession, root: str) -> DataFrame:
    return D.precision_table(_accumulation(spark, root))


def failure_table(spark: SparkSession, root: str) -> DataFrame:
    return D.failure_table(per_class_ap(spark, root), size_distribution(spark, root), _gt_all(spark, root))


def _gt_all(spark, root) -> DataFrame:
    return M.gt_boxes(_t(spark, root, "annotations").withColumn("bbox", F.coalesce("bbox", F.array())),
                      _t(spark, root, "images"), SPLIT)


def worst_classes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return D.worst_classes(failure_table(spark, root), k)


def model_comparison(spark: SparkSession, root: str, model_a: str = "transformer_m640",
                     model_b: str = "one_stage_n640") -> DataFrame:
    return D.model_comparison(evaluate_detector(spark, root), model_a, model_b)


def model_gap_significance(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Difference in AP of each pair of models, with the interval that the choice of images gives it."""
    gt, preds, models = _gt(spark, root), _preds(spark, root, positive=True), _models(spark, root)
    dets = coco.match_detections(gt, preds).persist(StorageLevel.MEMORY_AND_DISK)
    acc = coco.accumulate(dets, coco.gt_counts(gt).crossJoin(F.broadcast(models)), ["model"], **ALL_AREAS)
    summary = coco.summary_metrics(coco.per_class_metrics(acc, ["model"]), ["model"])
    return significance.model_gaps(dets, gt, _valid_ids(spark, root), models, summary, seed)


def find_label_errors(spark: SparkSession, root: str, min_score: float = 0.25) -> DataFrame:
    """Objects that all models agree on and the valid ground truth lacks, boxes loosely or calls something else."""
    return agreement.find_label_errors(_gt(spark, root), _preds(spark, root, positive=True, min_score=min_score),
                                       _models(spark, root))


def merge_model_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The predictions of all models as one result without double boxes.

    With ``out``, it is written there as one JSON array, ``ensemble.json``, and
    ``{out}/report`` compares the twelve COCO metrics of that file with each model's.
    """
    preds = _preds(spark, root, positive=True)
    merged = agreement.merge_results(preds)
    if out:
        merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
        order = ["image_id", "turn", "source", "pred_pos"]
        write_coco_results(merged.withColumns({"turn": -F.col("score"), "source": F.col("model"), "model": F.lit("ensemble")}),
                           out, ["ensemble"], order)
        written = M.pred_boxes(read_coco_results(spark, out, ["ensemble"]).withColumnRenamed("pos", "pred_pos"),
                               _t(spark, root, "images"), SPLIT, positive=True)
        models = _models(spark, root).union(spark.createDataFrame([("ensemble",)], "model string"))
        acc, groups = coco.evaluate(_gt(spark, root), preds.unionByName(written), models=models)
        coco.summary_metrics(coco.per_class_metrics(acc, groups), groups).write.mode("overwrite").json(f"{out}/report")
    return merged


def benchmark_against_baselines(spark: SparkSession, root: str, min_score: float = 0.001, out: str | None = None
                                ) -> DataFrame:
    """Each model's box AP against every published one; with ``out``, its six AP values times 100 are written there."""
    summary = coco.summary_metrics(_per_class(spark, root, min_score, **(AT_100 if out else ALL_AREAS)), ["model"])
    if out:
        summary = summary.persist(StorageLevel.MEMORY_AND_DISK)
        D.headline_metrics(summary).write.mode("overwrite").json(out)
    model_ap = summary.where(F.col("metric") == "ap").select("model", (100.0 * F.col("value")).alias("model_ap"))
    return D.compare_baselines(model_ap, _t(spark, root, "baselines"))


def image_slices(spark: SparkSession, root: str, attributes=SLICE_ATTRIBUTES, min_images: int = 10) -> DataFrame:
    """(image_id, attribute, value, n_images) of every slice of the valid images with enough images."""
    scene = attach_scene_attributes(_t(spark, root, "images"), _t(spark, root, "frames"), SPLIT, "unknown")
    long = scene.select(F.col("id").alias("image_id"), F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("s")) \
        .select("image_id", "s.attribute", "s.value").distinct()
    sizes = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n_images"))
    return long.join(F.broadcast(sizes.where(F.col("n_images") >= min_images)), ["attribute", "value"])


def _slice_eval(spark, root, attributes, **parts):
    # One row per image and slice (three per image): cached, it feeds the matching join and the sizes.
    slices = image_slices(spark, root, attributes).persist(StorageLevel.MEMORY_AND_DISK)
    acc, gcols = coco.evaluate(_gt(spark, root), _preds(spark, root, positive=True),
                               slices.select("image_id", "attribute", "value"), ["attribute", "value"],
                               _models(spark, root), **ALL_AREAS, **parts)
    return coco.per_class_metrics(acc, gcols), slices


def metrics_by_slice(spark: SparkSession, root: str, min_images: int = 10) -> DataFrame:
    per_class, slices = _slice_eval(spark, root, SLICE_ATTRIBUTES)
    sm = per_class.groupBy("model", "attribute", "value").agg(F.avg("ap").alias("ap"), F.avg("ap50").alias("ap50"))
    sizes = slices.select("attribute", "value", "n_images").distinct()
    models = _t(spark, root, "predictions").select("model").distinct()
    out = sizes.crossJoin(F.broadcast(models)).join(sm, ["model", "attribute", "value"], "left")
    w = Window.partitionBy("model", "attribute").orderBy(F.col("ap50").desc_nulls_last(), "value")
    return out.select("model", "attribute", "value", "n_images", "ap", "ap50",
                      F.row_number().over(w).cast("int").alias("rank"))


def per_class_ap_by_slice(spark: SparkSession, root: str) -> DataFrame:
    per_class, slices = _slice_eval(spark, root, ["timeofday"], levels=[0])
    gt = _gt(spark, root).join(slices.select("image_id", "value", "n_images"), "image_id")
    n_gt = gt.groupBy("value", "n_images", F.col("gt_category").alias("category_id")).agg(
        F.count(F.lit(1)).alias("n_gt"))
    out = per_class.where(F.col("ap50").isNotNull()).join(n_gt, ["value", "category_id"])
    return out.select("model", F.col("value").alias("timeofday"), F.col("category_id").cast("int"),
                      "n_images", "n_gt", "ap50")


def run_evaluation(spark: SparkSession, root: str, out: str, min_score: float | None = None,
                   run: dict[str, str] | None = None) -> dict[str, str]:
    """Evaluate every model on the valid split and write all metric tables under ``out``.

    The precision table is computed once and cached, and every COCO-derived
    table (metrics, per-class AP, sizes, PR curves, failures, worst classes)
    is read from it; confusion, F1 sweep and slices are written beside them,
    each row carrying the run metadata (split, score cut and caller's fields).
    """
    from boxlake.sources.files import write_metrics

    acc = _accumulation(spark, root, min_score).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_class = coco.per_class_metrics(acc, ["model"])
        summary = coco.summary_metrics(per_class, ["model"])
        pcap = D.per_class_ap(per_class, _t(spark, root, "categories"), _gt(spark, root))
        failures = D.failure_table(pcap, size_distribution(spark, root), _gt_all(spark, root))
        tables = {
            "metrics": summary,
            "per_class_ap": pcap,
            "metrics_by_size": D.metrics_by_size(summary),
            "pr_curves": D.pr_curves(acc),
            "failure_table": failures,
            "worst_classes": D.worst_classes(failures),
            "confusion_matrix": confusion_matrix(spark, root),
            "f1_sweep": f1_sweep(spark, root),
            "metrics_by_slice": metrics_by_slice(spark, root),
        }
        meta = {"split": SPLIT, "min_score": "none" if min_score is None else str(min_score), **(run or {})}
        return write_metrics(tables, out, meta)
    finally:
        acc.unpersist()
