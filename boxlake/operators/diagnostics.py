"""Detector diagnostics built on matching: confusion, F1 sweep, per-image errors and AP tables.

Greedy matching in score order is run once: dropping predictions below a
score cut removes a suffix of the visiting order, which cannot change any
earlier match, so the matches at a cut are exactly the matches whose
prediction scores at least the cut. The F1 sweep and the per-image error
counts are therefore conditional counts over one matching, not 18 reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlake.functions.geometry import size_bucket
from boxlake.functions.grids import F1_THRESHOLDS
from boxlake.operators import coco
from boxlake.operators.matching import greedy_match, model_list

BACKGROUND = "background"


def confusion_matrix(gt: DataFrame, preds: DataFrame, categories: DataFrame, iou: float = 0.5,
                     order: str = "file", models: DataFrame | None = None) -> DataFrame:
    """Predicted (rows) by true (columns) class counts with a background class, zero-filled grid."""
    ids = categories.select("id")
    gt = gt.join(ids.withColumnRenamed("id", "gt_category"), "gt_category", "left_semi")
    preds = preds.join(ids.withColumnRenamed("id", "pred_category"), "pred_category", "left_semi")
    models = models if models is not None else model_list(preds)
    # At most one row per GT box; cached because three outputs read it.
    m = greedy_match(gt, preds, iou, order).persist(StorageLevel.MEMORY_AND_DISK)
    names = F.broadcast(categories.select("id", "name"))
    pn = names.select(F.col("id").alias("pred_category"), F.col("name").alias("predicted"))
    gn = names.select(F.col("id").alias("gt_category"), F.col("name").alias("actual"))
    matched = (m.join(preds.select("model", "pred_pos", "pred_category"), ["model", "pred_pos"])
               .join(gt.select("gt_pos", "gt_category"), "gt_pos")
               .join(pn, "pred_category").join(gn, "gt_category").select("model", "predicted", "actual"))
    fp = (preds.select("model", "pred_pos", "pred_category").join(m.select("model", "pred_pos"),
                                                                  ["model", "pred_pos"], "left_anti")
          .join(pn, "pred_category").select("model", "predicted", F.lit(BACKGROUND).alias("actual")))
    fn = (gt.select("gt_pos", "gt_category").crossJoin(F.broadcast(models))
          .join(m.select("model", "gt_pos"), ["model", "gt_pos"], "left_anti")
          .join(gn, "gt_category").select("model", F.lit(BACKGROUND).alias("predicted"), "actual"))
    counts = matched.unionByName(fp).unionByName(fn).groupBy("model", "predicted", "actual").agg(
        F.count(F.lit(1)).alias("n"))
    axis = categories.select(F.col("name").alias("v")).union(
        categories.sparkSession.createDataFrame([(BACKGROUND,)], "v string"))
    # The grid is models x (classes + 1)^2 rows; both axes are broadcast.
    grid = (models.crossJoin(F.broadcast(axis.withColumnRenamed("v", "predicted")))
            .crossJoin(F.broadcast(axis.withColumnRenamed("v", "actual"))))
    return grid.join(counts, ["model", "predicted", "actual"], "left").select(
        "model", "predicted", "actual", F.coalesce("n", F.lit(0).cast("long")).alias("n"))


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def f1_sweep(gt: DataFrame, preds: DataFrame, iou: float = 0.5,
             thresholds: Sequence[float] = F1_THRESHOLDS, models: DataFrame | None = None) -> DataFrame:
    """Pooled TP/FP/FN, precision, recall and F1 per model at each score threshold."""
    m = greedy_match(gt, preds, iou, "score").join(preds.select("model", "pred_pos", "score"), ["model", "pred_pos"])
    tp = m.groupBy("model").agg(*[F.count_if(F.col("score") >= t).alias(f"tp{i}") for i, t in enumerate(thresholds)])
    kept = preds.groupBy("model").agg(*[F.count_if(F.col("score") >= t).alias(f"k{i}")
                                        for i, t in enumerate(thresholds)])
    n_gt = gt.agg(F.count(F.lit(1)).alias("n_gt"))
    if models is not None:
        kept = models.join(kept, "model", "left").na.fill(0)
    wide = kept.join(tp, "model", "left").crossJoin(F.broadcast(n_gt))
    rows = wide.select("model", "n_gt", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(float(t)).alias("threshold"),
                 F.coalesce(F.col(f"tp{i}"), F.lit(0)).alias("tp"), F.col(f"k{i}").alias("kept"))
        for i, t in enumerate(thresholds)])).alias("s")).select("model", "n_gt", "s.*")
    rows = rows.withColumns({"fp": F.col("kept") - F.col("tp"), "fn": F.col("n_gt") - F.col("tp")})
    rows = rows.withColumns({"precision": _ratio(F.col("tp"), F.col("tp") + F.col("fp")),
                             "recall": _ratio(F.col("tp"), F.col("tp") + F.col("fn"))})
    rows = rows.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall")))
    return rows.select("model", F.col("i").cast("int"), "threshold", F.col("tp").cast("long"),
                       F.col("fp").cast("long"), F.col("fn").cast("long"), "precision", "recall", "f1")


def best_threshold(sweep: DataFrame) -> DataFrame:
    """Per model, the threshold of highest F1; the lowest threshold wins a tie."""
    best = sweep.groupBy("model").agg(F.max_by(F.struct("threshold", "f1", "precision", "recall"),
                                               F.struct(F.col("f1"), -F.col("threshold"))).alias("b"))
    return best.select("model", "b.threshold", "b.f1", "b.precision", "b.recall")


def image_error_counts(gt: DataFrame, preds: DataFrame, images: DataFrame, split: str = "valid",
                       min_score: float = 0.25, iou: float = 0.5, models: DataFrame | None = None) -> DataFrame:
    """Per model and image of the split: GT, kept predictions, hits, false alarms and misses."""
    kept = preds.where(F.col("score") >= min_score)
    m = greedy_match(gt, kept, iou, "score")
    models = models if models is not None else model_list(preds)
    imgs = images.where(F.col("split") == split).select(F.col("id").alias("image_id")).distinct()
    n_gt = gt.groupBy("image_id").agg(F.count(F.lit(1)).alias("n_gt"))
    n_pred = kept.groupBy("model", "image_id").agg(F.count(F.lit(1)).alias("n_pred"))
    tp = m.groupBy("model", "image_id").agg(F.count(F.lit(1)).alias("tp"))
    out = (imgs.crossJoin(F.broadcast(models)).join(n_gt, "image_id", "left")
           .join(n_pred, ["model", "image_id"], "left").join(tp, ["model", "image_id"], "left"))
    z = F.lit(0).cast("long")
    out = out.select("model", "image_id", F.coalesce("n_gt", z).alias("n_gt"),
                     F.coalesce("n_pred", z).alias("n_pred"), F.coalesce("tp", z).alias("tp"))
    return out.withColumns({"fp": F.col("n_pred") - F.col("tp"), "fn": F.col("n_gt") - F.col("tp")})


def hard_images(errors: DataFrame, images: DataFrame, split: str = "valid", min_fn: int = 10) -> DataFrame:
    names = images.where(F.col("split") == split).select(F.col("id").alias("image_id"), "file_name")
    hard = errors.where(F.col("fn") >= min_fn).join(names, "image_id")
    return hard.select("model", "image_id", "file_name", "fn", "n_gt",
                       (F.col("fn") / F.col("n_gt")).alias("miss_rate"))


def gt_vs_pred_counts(gt: DataFrame, preds: DataFrame, categories: DataFrame, models: DataFrame | None = None
                      ) -> DataFrame:
    """GT and predicted boxes per model and class with GT, ordered by GT count."""
    n_gt = gt.groupBy(F.col("gt_category").alias("category_id")).agg(F.count(F.lit(1)).alias("n_gt"))
    n_pred = preds.groupBy("model", F.col("pred_category").alias("category_id")).agg(
        F.count(F.lit(1)).alias("n_pred"))
    models = models if models is not None else model_list(preds)
    out = (n_gt.crossJoin(F.broadcast(models)).join(n_pred, ["model", "category_id"], "left")
           .join(F.broadcast(categories.select(F.col("id").alias("category_id"), "name")), "category_id", "left"))
    out = out.withColumn("n_pred", F.coalesce("n_pred", F.lit(0).cast("long")))
    w = Window.partitionBy("model").orderBy(F.col("n_gt").desc(), "category_id")
    return out.select("model", F.col("category_id").cast("int"), "name", "n_gt", "n_pred",
                      F.row_number().over(w).cast("int").alias("ordinal"))


def size_distribution(gt: DataFrame, categories: DataFrame) -> DataFrame:
    """Small, medium and large GT per class, with the small share."""
    sized = gt.select(F.col("gt_category").alias("category_id"), size_bucket(F.col("gt_area")).alias("size")) \
              .where(F.col("size").isNotNull())
    out = sized.groupBy("category_id").agg(*[F.count_if(F.col("size") == s).alias(f"n_{s}")
                                             for s in ("small", "medium", "large")])
    out = out.join(F.broadcast(categories.select(F.col("id").alias("category_id"), "name")), "category_id", "left")
    total = F.col("n_small") + F.col("n_medium") + F.col("n_large")
    return out.select(F.col("category_id").cast("int"), "name", "n_small", "n_medium", "n_large",
                      (100.0 * F.col("n_small") / total).alias("pct_small"))


# ---------------------------------------------------------------------------
# COCO-derived tables
# ---------------------------------------------------------------------------

def per_class_ap(per_class: DataFrame, categories: DataFrame, gt: DataFrame) -> DataFrame:
    """Six AP values per model and class with non-crowd GT, ranked by AP at IoU .5, with the class mean.

    A class none of whose GT has an area in any range has null values and comes last.
    """
    classes = gt.where(F.col("iscrowd") == 0).select(F.col("gt_category").alias("category_id")).distinct()
    rows = per_class.join(classes, "category_id", "left_semi")
    names = F.broadcast(categories.select(F.col("id").alias("category_id"), "name"))
    w = Window.partitionBy("model").orderBy(F.col("ap50").desc_nulls_last(), "category_id")
    rows = rows.join(names, "category_id", "left")
    return rows.select("model", F.col("category_id").cast("int"), "name", "ap", "ap50", "ap75",
                       "ap_small", "ap_medium", "ap_large",
                       F.row_number().over(w).cast("int").alias("rank"),
                       F.avg("ap").over(Window.partitionBy("model")).alias("mean_ap"))


def metrics_by_size(summary: DataFrame) -> DataFrame:
    wide = summary.groupBy("model").pivot("metric", coco.METRICS).agg(F.first("value"))
    return wide.select("model", F.explode(F.array(*[
        F.struct(F.lit(s).alias("size"), F.col(f"ap_{s}").alias("map"), F.col(f"ar_{s}").alias("ar"))
        for s in ("small", "medium", "large")])).alias("s")).select("model", "s.*")


def pr_curves(acc: DataFrame) -> DataFrame:
    """101-point curve per model and class at IoU .5, all areas, 100 detections, with its mean (AP50)."""
    curve = acc.where((F.col("iou_index") == 0) & (F.col("area_range") == "all") & (F.col("max_dets") == 100)
                      & F.col("precision").isNotNull())
    curve = curve.withColumn("ap50", F.avg("precision").over(Window.partitionBy("model", "category_id")))
    return curve.select("model", F.col("category_id").cast("int"), F.col("point").cast("int").alias("i"),
                        (F.col("point") * 0.01).alias("recall"), "precision", "ap50")


def precision_table(acc: DataFrame) -> DataFrame:
    return acc.select("model", F.col("category_id").cast("int"), F.col("iou_index").cast("int"), "area_range",
                      F.col("max_dets").cast("int"), F.col("point").cast("int").alias("i"),
                      "precision", "recall_final")


def failure_table(pcap: DataFrame, sizes: DataFrame, gt: DataFrame) -> DataFrame:
    n_gt = gt.groupBy(F.col("gt_category").alias("category_id")).agg(F.count(F.lit(1)).alias("n_gt"))
    out = pcap.join(n_gt, "category_id", "left").join(sizes.select("category_id", "pct_small"), "category_id", "left")
    w = Window.partitionBy("model").orderBy(F.col("ap50").desc_nulls_last(), "category_id")
    return out.select("model", "category_id", "name", "ap", "ap50", "n_gt", "pct_small",
                      F.row_number().over(w).cast("int").alias("rank"))


def worst_classes(failures: DataFrame, k: int = 3, few: int = 100, small_share: float = 50.0) -> DataFrame:
    w = Window.partitionBy("model").orderBy(F.col("ap50").asc(), "category_id")
    worst = failures.where(F.col("ap50").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return worst.select("model", "rank", "category_id", "name", "ap50", "n_gt", "pct_small",
                        (F.col("n_gt") < few).alias("few_samples"),
                        F.coalesce(F.col("pct_small") > small_share, F.lit(False)).alias("mostly_small"))


def model_comparison(summary: DataFrame, model_a: str, model_b: str) -> DataFrame:
    a = summary.where(F.col("model") == model_a).select("metric", F.col("value").alias("value_a"))
    b = summary.where(F.col("model") == model_b).select("metric", F.col("value").alias("value_b"))
    metrics = summary.sparkSession.createDataFrame([(m,) for m in coco.METRICS], "metric string")
    out = metrics.join(a, "metric", "left").join(b, "metric", "left")
    va, vb = F.col("value_a"), F.col("value_b")
    better = (F.when(va.isNull() | vb.isNull(), F.lit(None).cast("string"))
              .when(vb > va, F.lit(model_b)).when(va > vb, F.lit(model_a)).otherwise(F.lit("tie")))
    return out.select("metric", "value_a", "value_b", (vb - va).alias("difference"), better.alias("better"))


def headline_metrics(summary: DataFrame) -> DataFrame:
    """The six AP values of each model, times 100: ``model, metric, value``."""
    return summary.where(F.col("metric").startswith("ap")).select("model", "metric", (100.0 * F.col("value")).alias("value"))


def compare_baselines(model_ap: DataFrame, baselines: DataFrame) -> DataFrame:
    """Difference of each model's box AP (0-100) from each baseline, strict beats flag and count."""
    out = model_ap.crossJoin(F.broadcast(baselines.select("name", F.col("box_ap").alias("baseline_ap"))))
    out = out.withColumns({"difference": F.col("model_ap") - F.col("baseline_ap"),
                           "beats": F.col("model_ap") > F.col("baseline_ap")})
    out = out.withColumn("n_beaten", F.count_if("beats").over(Window.partitionBy("model")))
    return out.select("model", "name", "baseline_ap", "model_ap", "difference", "beats", "n_beaten")
