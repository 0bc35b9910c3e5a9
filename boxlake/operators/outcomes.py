"""Outcome tagging of every box (tp / fp / fn) and the reports built on it.

Tagging is one-to-one matching per image in descending score order at one
IoU level. 'classwise' pairs a prediction only with GT of its class;
'cross_class' lets it pair with GT of any class, and a pair whose labels
differ counts as a false positive plus a false negative. Everything reuses
the bounded greedy fold of ``matching.greedy_match``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlake.functions.grids import IOU_LEVELS
from boxlake.functions.ordering import running_sums
from boxlake.operators.matching import candidate_pairs, greedy_fold, greedy_match, model_list

MODES = {"classwise": True, "cross_class": False}
NONE_LABEL = "(none)"


def tag_outcomes(gt: DataFrame, preds: DataFrame, iou: float = 0.5, modes=tuple(MODES)) -> DataFrame:
    """One row per model, mode and box: kind 'gt'/'pred', outcome tp/fp/fn, partner and IoU."""
    models = model_list(preds)
    parts = []
    for mode in modes:
        m = greedy_match(gt, preds, iou, "score", MODES[mode]).persist(StorageLevel.MEMORY_AND_DISK)
        m = (m.join(preds.select("model", "pred_pos", "pred_category"), ["model", "pred_pos"])
             .join(gt.select("gt_pos", "gt_category"), "gt_pos"))
        same = F.col("pred_category") == F.col("gt_category")
        pred_side = preds.select("model", "image_id", "pred_pos", "pred_category").join(
            m.select("model", "pred_pos", "gt_pos", "iou", same.alias("_same")), ["model", "pred_pos"], "left")
        parts.append(pred_side.select(
            "model", F.lit(mode).alias("mode"), F.lit("pred").alias("kind"), "image_id",
            F.col("pred_pos").alias("pos"), F.col("pred_category").alias("category_id"),
            F.when(F.coalesce("_same", F.lit(False)), "tp").otherwise("fp").alias("outcome"),
            F.col("gt_pos").alias("partner_pos"), "iou"))
        gt_side = gt.select("image_id", "gt_pos", "gt_category").crossJoin(F.broadcast(models)).join(
            m.select("model", "gt_pos", "pred_pos", "iou", same.alias("_same")), ["model", "gt_pos"], "left")
        parts.append(gt_side.select(
            "model", F.lit(mode).alias("mode"), F.lit("gt").alias("kind"), "image_id",
            F.col("gt_pos").alias("pos"), F.col("gt_category").alias("category_id"),
            F.when(F.coalesce("_same", F.lit(False)), "tp").otherwise("fn").alias("outcome"),
            F.col("pred_pos").alias("partner_pos"), "iou"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def image_outcome_counts(tags: DataFrame) -> DataFrame:
    """Per model, mode and image: true positives, false positives and false negatives."""
    return tags.groupBy("model", "mode", "image_id").agg(
        F.count_if((F.col("kind") == "pred") & (F.col("outcome") == "tp")).alias("tp"),
        F.count_if(F.col("outcome") == "fp").alias("fp"),
        F.count_if(F.col("outcome") == "fn").alias("fn"))


def outcome_confusion(tags: DataFrame, categories: DataFrame) -> DataFrame:
    """True label by predicted label counts per model and mode, with '(none)' for unmatched boxes."""
    names = F.broadcast(categories.select(F.col("id").alias("category_id"), "name"))
    label = F.coalesce(F.col("name"), F.col("category_id").cast("string"))
    t = tags.join(names, "category_id", "left").withColumn("label", label)
    alone = t.where(F.col("partner_pos").isNull())
    is_gt = F.col("kind") == "gt"
    alone = alone.select("model", "mode", F.when(is_gt, F.col("label")).otherwise(NONE_LABEL).alias("actual"),
                         F.when(is_gt, NONE_LABEL).otherwise(F.col("label")).alias("predicted"))
    paired = t.where(F.col("partner_pos").isNotNull())
    keys = ["model", "mode", "gt_pos"]
    preds = paired.where(~is_gt).select("model", "mode", F.col("partner_pos").alias("gt_pos"), F.col("label").alias("predicted"))
    gts = paired.where(is_gt).select("model", "mode", F.col("pos").alias("gt_pos"), F.col("label").alias("actual"))
    out = alone.unionByName(preds.join(gts, keys).select("model", "mode", "actual", "predicted"))
    return out.groupBy("model", "mode", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def detection_report(tags: DataFrame, categories: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, with micro, macro and weighted averages."""
    per = tags.groupBy("model", "mode", "category_id").agg(
        F.count_if((F.col("kind") == "pred") & (F.col("outcome") == "tp")).alias("tp"),
        F.count_if(F.col("outcome") == "fp").alias("fp"),
        F.count_if(F.col("outcome") == "fn").alias("fn"),
        F.count_if(F.col("kind") == "gt").alias("support"))

    def scores(df):
        p = F.when(F.col("tp") + F.col("fp") == 0, 0.0).otherwise(F.col("tp") / (F.col("tp") + F.col("fp")))
        r = F.when(F.col("tp") + F.col("fn") == 0, 0.0).otherwise(F.col("tp") / (F.col("tp") + F.col("fn")))
        df = df.withColumns({"precision": p, "recall": r})
        return df.withColumn("f1", F.when(F.col("precision") + F.col("recall") == 0, 0.0).otherwise(
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))

    names = F.broadcast(categories.select(F.col("id").alias("category_id"), "name"))
    per = scores(per).join(names, "category_id", "left").withColumn(
        "label", F.coalesce("name", F.col("category_id").cast("string")))
    cols = ["model", "mode", "label", "precision", "recall", "f1", "support"]
    micro = scores(per.groupBy("model", "mode").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "support")])) \
        .withColumn("label", F.lit("micro avg"))
    scored = per.where(F.col("support") > 0)
    macro = scored.groupBy("model", "mode").agg(
        *[F.avg(c).alias(c) for c in ("precision", "recall", "f1")], F.sum("support").alias("support")) \
        .withColumn("label", F.lit("macro avg"))
    weighted = scored.groupBy("model", "mode").agg(
        *[(F.sum(F.col(c) * F.col("support")) / F.sum("support")).alias(c) for c in ("precision", "recall", "f1")],
        F.sum("support").alias("support")).withColumn("label", F.lit("weighted avg"))
    return per.select(*cols).unionByName(micro.select(*cols)).unionByName(macro.select(*cols)) \
        .unionByName(weighted.select(*cols))


def outcome_map(gt: DataFrame, preds: DataFrame, levels=IOU_LEVELS, modes=tuple(MODES)) -> DataFrame:
    """Mean AP over the IoU levels per model and mode, from tagging at each level.

    Per (mode, level, class) the predictions of the class, by descending
    score, are true positives when tagged 'tp'; AP is the mean of the
    101-point interpolated precision, the mean over classes with GT gives
    the level's mAP and the mean over levels the result.
    """
    models = model_list(preds)
    spark = gt.sparkSession
    level_df = spark.createDataFrame(list(enumerate(float(v) for v in levels)), "level int, level_iou double")
    mode_df = spark.createDataFrame([(m, MODES[m]) for m in modes], "mode string, classwise boolean")
    # Every (mode, level) matching runs in one pass: a pair enters each level it qualifies for.
    cands = candidate_pairs(gt, preds, min(levels)).crossJoin(F.broadcast(level_df)).crossJoin(F.broadcast(mode_df))
    cands = cands.where((F.col("iou") >= F.col("level_iou"))
                        & (~F.col("classwise") | (F.col("pred_category") == F.col("gt_category"))))
    m = greedy_fold(cands, gt, "score", keys=("mode", "level")).join(gt.select("gt_pos", "gt_category"), "gt_pos")
    # The predictions before one in its class are the same at every level and in every mode: counted once.
    order = ["_neg", "pred_pos"]
    ranked = running_sums(preds.select("model", F.col("pred_category").alias("category_id"), (-F.col("score")).alias("_neg"),
                                       "pred_pos", F.lit(1).cast("long").alias("one")),
                          ["model", "category_id"], order, ["one"], prefix="b_")
    g = ["model", "mode", "level", "category_id"]
    rows = m.join(ranked, ["model", "pred_pos"]).where(F.col("gt_category") == F.col("category_id")).select(
        *g, *order, "b_one", F.lit(1).cast("long").alias("tp"))
    # At most one row per GT box, level and mode; cached because the running sums read it more than once.
    rows = running_sums(rows.persist(StorageLevel.MEMORY_AND_DISK), g, order, ["tp"], prefix="b_")
    npos = gt.groupBy(F.col("gt_category").alias("category_id")).agg(F.count(F.lit(1)).alias("npos"))
    rows = rows.join(npos, "category_id")
    rows = rows.withColumns({"prec": (F.col("b_tp") + 1) / (F.col("b_one") + 1).cast("double"),
                             "rec": (F.col("b_tp") + 1) / F.col("npos").cast("double")})
    i0 = F.least(F.lit(100), F.floor(F.col("rec") * 100)).cast("int")
    rows = rows.withColumn("_i0", i0).withColumn(
        "point", F.when(F.col("_i0") * 0.01 > F.col("rec"), F.col("_i0") - 1)
        .when((F.col("_i0") < 100) & ((F.col("_i0") + 1) * 0.01 <= F.col("rec")), F.col("_i0") + 1)
        .otherwise(F.col("_i0")))
    best = rows.groupBy(*g, "point").agg(F.max("prec").alias("_p"))
    grid = (npos.crossJoin(F.broadcast(models))
            .crossJoin(F.broadcast(gt.sparkSession.createDataFrame([(m,) for m in modes], "mode string")))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(len(levels) - 1))).alias("level"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("point")))
    w = Window.partitionBy(*g).orderBy(F.col("point").desc()).rowsBetween(Window.unboundedPreceding, 0)
    curve = grid.join(best, [*g, "point"], "left").withColumn("precision", F.coalesce(F.max("_p").over(w),
                                                                                      F.lit(0.0)))
    ap = curve.groupBy(*g).agg(F.avg("precision").alias("ap"))
    return ap.groupBy("model", "mode").agg(F.avg("ap").alias("map"), F.count_distinct("category_id").alias("n_classes"))
