"""Pairing predictions with ground truth: IoU pairs, greedy one-to-one matching and outcomes.

Boxes only ever pair within one image and where they touch, so every comparison
is an equi-join on the image id and a cell of a grid over the image. Images are
heavily skewed (one image can hold a large share of all predictions), so the join
salts hot images: their predictions are spread over several salt values and their
(few) ground-truth boxes are replicated to each. Greedy matching is sequential within an image; it runs
as a fold inside the JVM over a per-image candidate list whose size is
bounded by the square of the image's ground-truth count (see
``greedy_match``), never by its prediction count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxlake.functions.ordering import top_n

def gt_boxes(annotations: DataFrame, images: DataFrame, split: str = "valid") -> DataFrame:
    """Ground truth of one split on existing images, with a box; area is w*h when not stored."""
    ids = images.where(F.col("split") == split).select(F.col("id").alias("image_id")).distinct()
    gt = annotations.where((F.col("split") == split) & F.col("bbox").isNotNull()).join(ids, "image_id", "left_semi")
    b = F.col("bbox")
    return gt.select(
        "image_id", "gt_pos", F.col("category_id").alias("gt_category"),
        F.get(b, 0).alias("gx"), F.get(b, 1).alias("gy"), F.get(b, 2).alias("gw"), F.get(b, 3).alias("gh"),
        F.coalesce(F.col("area"), F.get(b, 2) * F.get(b, 3)).alias("gt_area"),
        F.coalesce(F.col("iscrowd"), F.lit(0)).alias("iscrowd"))


def pred_boxes(predictions: DataFrame, images: DataFrame, split: str = "valid", need_score: bool = True,
               positive: bool = False, min_score: float | None = None) -> DataFrame:
    """Predictions on existing images of one split, with a box (and a score, a positive size...)."""
    ids = images.where(F.col("split") == split).select(F.col("id").alias("image_id")).distinct()
    p = predictions.where(F.col("bbox").isNotNull())
    if need_score:
        p = p.where(F.col("score").isNotNull())
    if min_score is not None:
        p = p.where(F.col("score") >= min_score)
    p = p.join(ids, "image_id", "left_semi")
    b = F.col("bbox")
    out = p.select("model", "image_id", "pred_pos", F.col("category_id").alias("pred_category"),
                   F.get(b, 0).alias("px"), F.get(b, 1).alias("py"), F.get(b, 2).alias("pw"),
                   F.get(b, 3).alias("ph"), "score")
    if positive:
        out = out.where((F.col("pw") > 0) & (F.col("ph") > 0))
    return out


def iou_expr(crowd: Column | None = None) -> Column:
    """IoU of the prediction (px..ph) and GT (gx..gh) columns; 0 when the union is not positive.

    With ``crowd`` true the overlap is divided by the prediction's area instead
    (the COCO rule for crowd regions).
    """
    iw = F.greatest(F.lit(0.0), F.least(F.col("px") + F.col("pw"), F.col("gx") + F.col("gw"))
                    - F.greatest(F.col("px"), F.col("gx")))
    ih = F.greatest(F.lit(0.0), F.least(F.col("py") + F.col("ph"), F.col("gy") + F.col("gh"))
                    - F.greatest(F.col("py"), F.col("gy")))
    inter = iw * ih
    union = F.col("pw") * F.col("ph") + F.col("gw") * F.col("gh") - inter
    if crowd is not None:
        union = F.when(crowd, F.col("pw") * F.col("ph")).otherwise(union)
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


# Cells of the grid that boxes are indexed by: width, height, columns and rows. Edge cells also hold what lies beyond.
CELLS = (320, 360, 4, 2)


def _cell_range(at: Column, size: Column, cell: int, most: int) -> tuple[Column, Column]:
    """First and last cell of a span along one axis."""
    first, last = (F.greatest(F.lit(0.0), F.least(F.lit(most - 1.0), F.floor(v / cell).cast("double"))).cast("int")
                   for v in (at, at + size))
    return first, last


def _in_cells(boxes: DataFrame, prefix: str) -> DataFrame:
    """One row per grid cell that a box touches, with its first column and row; empty boxes overlap nothing and go."""
    x, y, w, h = (F.col(f"{prefix}{c}") for c in "xywh")
    width, height, columns, rows = CELLS
    left, right = _cell_range(x, w, width, columns)
    top, bottom = _cell_range(y, h, height, rows)
    cells = F.flatten(F.transform(F.sequence(top, bottom), lambda r: F.transform(
        F.sequence(left, right), lambda c: r * columns + c)))
    return boxes.where((w > 0) & (h > 0)).select("*", left.alias(f"_{prefix}left"), top.alias(f"_{prefix}top"),
                                                 F.explode(cells).alias("_cell"))


def overlapping_pairs(preds: DataFrame, gt: DataFrame, hot_rows: int = 200_000, max_salts: int = 1024,
                      same: Sequence[str] = ()) -> DataFrame:
    """Pairs of a prediction and a GT box of one image that touch, found through a grid over the image.

    Only boxes in a shared cell, with equal values in the columns ``same``, meet, and a pair is made in the first cell that
    both touch. In an image with more than ``hot_rows`` predictions, these are
    spread over ``ceil(n / hot_rows)`` salt values by a hash of their key, and
    its GT rows are repeated for each. The table of such images has at most
    (rows / hot_rows) entries, so it is broadcast.
    """
    hot = F.broadcast(preds.groupBy("image_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows).select(
        "image_id", F.least(F.lit(max_salts), F.ceil(F.col("_n") / hot_rows)).cast("int").alias("_salts")))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    p = _in_cells(preds.join(hot, "image_id", "left").withColumn(
        "_salt", F.when(salts > 1, F.pmod(F.xxhash64("model", "pred_pos"), salts)).otherwise(0).cast("int")), "p").drop("_salts")
    g = _in_cells(gt.join(hot, "image_id", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts - 1))), "g").drop("_salts")
    first = F.greatest("_ptop", "_gtop") * CELLS[2] + F.greatest("_pleft", "_gleft")
    return p.join(g, ["image_id", *same, "_cell", "_salt"]).where(F.col("_cell") == first).drop(
        "_cell", "_salt", "_pleft", "_ptop", "_gleft", "_gtop")


def pairwise_iou(gt: DataFrame, preds: DataFrame, hot_rows: int = 200_000) -> DataFrame:
    """Every (model, GT, prediction) pair of one image with IoU > 0, class ignored."""
    pairs = overlapping_pairs(preds, gt, hot_rows).withColumn("iou", iou_expr())
    return pairs.where(F.col("iou") > 0).select("model", "image_id", "gt_pos", "pred_pos", "iou")


def _visit_order(order: str) -> list[Column]:
    if order == "score":
        return [(-F.col("score")).alias("_o1"), F.col("pred_pos").alias("_o2")]
    if order == "file":
        return [F.col("pred_pos").alias("_o1"), F.col("pred_pos").alias("_o2")]
    raise ValueError(f"unknown visiting order: {order}")


def candidate_pairs(gt: DataFrame, preds: DataFrame, min_iou: float, hot_rows: int = 200_000) -> DataFrame:
    """(prediction, GT) pairs of one image with IoU >= ``min_iou``, with both classes and the score."""
    pairs = overlapping_pairs(preds, gt, hot_rows).withColumn("iou", iou_expr())
    return pairs.where(F.col("iou") >= min_iou).select(
        "model", "image_id", "gt_pos", "pred_pos", "iou", "score", "pred_category", "gt_category")


def greedy_match(gt: DataFrame, preds: DataFrame, iou: float = 0.5, order: str = "score",
                 classwise: bool = False, hot_rows: int = 200_000,
                 candidates: DataFrame | None = None) -> DataFrame:
    """One-to-one greedy matching per model and image; returns the matched pairs.

    Predictions are visited in ``order`` ('score': descending score then
    position; 'file': position). Each takes the free GT of highest IoU (lowest
    gt_pos on ties) if that IoU >= ``iou``. With ``classwise`` only GT of the
    prediction's class may be taken.

    Pruning, exact: while a GT box g is free, every candidate of g (a
    prediction with IoU >= ``iou`` to g) that is visited takes some GT, since
    g itself qualifies. An image with G GT boxes can therefore see at most G
    such visits before g is taken, so only the first G candidates of each GT
    (in visiting order) can ever take it; later pairs are dropped. The fold
    input per image is then at most G*G pairs, however many predictions the
    image holds. ``candidates`` may pass pairs precomputed at a lower IoU
    (see ``candidate_pairs``) when matching at several levels.
    """
    pairs = (candidates if candidates is not None else candidate_pairs(gt, preds, iou, hot_rows))
    pairs = pairs.where(F.col("iou") >= iou)
    if classwise:
        pairs = pairs.where(F.col("pred_category") == F.col("gt_category"))
    return greedy_fold(pairs, gt, order)


def greedy_fold(pairs: DataFrame, gt: DataFrame, order: str = "score", keys: tuple[str, ...] = ()) -> DataFrame:
    """Greedy matching over qualifying candidate pairs, per (model, image, *keys).

    ``pairs`` hold (model, image_id, gt_pos, pred_pos, iou, score) rows that
    may be taken, already filtered by IoU and class rules; ``keys`` lets
    several matchings (e.g. one per IoU level) run in one pass.
    """
    keys = list(keys)
    g_counts = gt.groupBy("image_id").agg(F.count(F.lit(1)).alias("_g"))
    pairs = pairs.select("model", "image_id", *keys, "gt_pos", "pred_pos", "iou", *_visit_order(order))
    pairs = pairs.join(g_counts, "image_id")
    pairs = top_n(pairs, ["model", "image_id", *keys, "gt_pos"], ["_o1", "_o2"], "_g",
                  salt_cols=["model", "pred_pos"], rank_col="_cr")
    cand = pairs.groupBy("model", "image_id", *keys).agg(F.array_sort(F.collect_list(F.struct(
        F.col("_o1"), F.col("_o2"), (-F.col("iou")).alias("_niou"), F.col("gt_pos"), F.col("pred_pos"),
        F.col("iou")))).alias("cands"))
    init = F.struct(F.array().cast("array<bigint>").alias("taken"), F.lit(None).cast("bigint").alias("last"),
                    F.array().cast("array<struct<pred_pos:bigint,gt_pos:bigint,iou:double>>").alias("out"))

    def step(acc, c):
        skip = F.coalesce(acc["last"] == c["pred_pos"], F.lit(False)) | F.array_contains(acc["taken"], c["gt_pos"])
        took = F.struct(F.array_append(acc["taken"], c["gt_pos"]).alias("taken"), c["pred_pos"].alias("last"),
                        F.array_append(acc["out"], F.struct(c["pred_pos"].alias("pred_pos"),
                                                            c["gt_pos"].alias("gt_pos"),
                                                            c["iou"].alias("iou"))).alias("out"))
        return F.when(skip, acc).otherwise(took)

    folded = cand.select("model", "image_id", *keys, F.aggregate("cands", init, step)["out"].alias("m"))
    return folded.select("model", "image_id", *keys, F.inline("m"))


def model_list(preds: DataFrame) -> DataFrame:
    return preds.select("model").distinct()


def greedy_outcomes(gt: DataFrame, preds: DataFrame, iou: float = 0.5, order: str = "score",
                    classwise: bool = False, models: DataFrame | None = None) -> DataFrame:
    """Matches, unmatched predictions and missed GT of greedy matching, one row each.

    Missed GT are listed per model: the GT table is crossed with the (tiny)
    list of models before the anti-join.
    """
    # At most one row per GT box; cached because three outputs read it.
    m = greedy_match(gt, preds, iou, order, classwise).persist(StorageLevel.MEMORY_AND_DISK)
    matches = m.select("model", "image_id", "gt_pos", "pred_pos", "iou", F.lit("match").alias("outcome"))
    unmatched = preds.select("model", "image_id", "pred_pos").join(
        m.select("model", "pred_pos"), ["model", "pred_pos"], "left_anti").select(
        "model", "image_id", F.lit(None).cast("bigint").alias("gt_pos"), "pred_pos",
        F.lit(None).cast("double").alias("iou"), F.lit("unmatched").alias("outcome"))
    models = models if models is not None else model_list(preds)
    missed = gt.select("image_id", "gt_pos").crossJoin(F.broadcast(models)).join(
        m.select("model", "gt_pos"), ["model", "gt_pos"], "left_anti").select(
        "model", "image_id", "gt_pos", F.lit(None).cast("bigint").alias("pred_pos"),
        F.lit(None).cast("double").alias("iou"), F.lit("missed").alias("outcome"))
    return matches.unionByName(unmatched).unionByName(missed)
