"""What several models say together: likely mistakes in the ground truth, and one merged result.

Equal boxes of one class and image are compared once, whichever models and
however many records they come from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxlake.functions.ordering import GROUP_LIMIT_THRESHOLD
from boxlake.operators.matching import iou_expr, overlapping_pairs
from boxlake.session import ship_package, work_folder

BOX = ["px", "py", "pw", "ph"]
PLACE = ["image_id", "category_id", *BOX]
#: Pairs of boxes that a task compares at once, more only if one image and class has more.
PAIRS = 1_000_000


def _other(boxes: DataFrame, *columns: Column) -> DataFrame:
    """The same boxes as the second side of a pair."""
    return boxes.select("image_id", "category_id", *(F.col(c).alias("g" + c[1]) for c in BOX), *columns)


def find_label_errors(gt: DataFrame, preds: DataFrame, models: DataFrame, agree: float = 0.5, touch: float = 0.1
                      ) -> DataFrame:
    """Predictions that every other model confirms and the ground truth contradicts.

    Models confirm each other by boxes of one class with an IoU of ``agree`` or
    more. ``error`` is 'no_label' if no labelled box reaches an IoU of ``touch``,
    'loose_box' if none reaches ``agree``, and 'wrong_class' if those that do have
    other classes. Objects within a crowd region of their class are left out.
    """
    n_models = models.count()
    preds = preds.withColumnRenamed("pred_category", "category_id")
    boxes = preds.groupBy(*PLACE).agg(F.min(F.struct("model", "pred_pos")).alias("first"),
                                      F.collect_set("model").alias("found_by")).select("first.*", *PLACE, "found_by")
    met = overlapping_pairs(boxes.drop("found_by"), _other(boxes, F.col("found_by")), same=["category_id"])
    confirmed = met.where(iou_expr() >= agree).groupBy("model", "pred_pos").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("found_by")))).alias("n")).where(
        (F.col("n") == n_models) & (F.col("n") > 1))
    boxes = boxes.drop("found_by").join(confirmed.select("model", "pred_pos"), ["model", "pred_pos"])

    crowd, same = F.col("iscrowd") == 1, F.col("gt_category") == F.col("category_id")
    iou = F.when(~crowd, iou_expr())
    labelled = overlapping_pairs(boxes, gt).groupBy("model", "pred_pos").agg(
        F.max(F.when(iou.isNotNull(), F.struct(iou.alias("iou"), (-F.col("gt_pos")).alias("last")))).alias("best"),
        F.coalesce(F.bool_or(same & (iou >= agree)), F.lit(False)).alias("right"),
        F.bool_or(crowd & same & (iou_expr(F.lit(True)) >= agree)).alias("in_crowd"))
    best = F.coalesce("best.iou", F.lit(0.0))
    error = F.when(best < touch, "no_label").when(best < agree, "loose_box").when(~F.col("right"), "wrong_class")
    found = (boxes.join(labelled, ["model", "pred_pos"], "left").where(~F.coalesce("in_crowd", F.lit(False)))
             .select(*PLACE, error.alias("error"), F.when(best >= touch, -F.col("best.last")).alias("gt_pos"), best.alias("iou"))
             .where(F.col("error").isNotNull()))
    return preds.join(found, PLACE).select("model", "pred_pos", "image_id", "category_id", "error", "gt_pos", "iou")


def _stored(df: DataFrame) -> DataFrame:
    folder = work_folder(df.sparkSession, "merged-boxes")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _conflicts(boxes: np.ndarray, sizes: np.ndarray, iou: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (earlier, later) of one group whose IoU is ``iou`` or more; groups of ``sizes`` follow each other."""
    at = np.arange(boxes.shape[1])
    behind = np.repeat(np.cumsum(sizes), sizes) - at - 1
    a = np.repeat(at, behind)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(behind) - behind, behind)
    (px, py, pw, ph), (gx, gy, gw, gh) = boxes[:, a], boxes[:, b]
    inter = (np.maximum(0, np.minimum(px + pw, gx + gw) - np.maximum(px, gx))
             * np.maximum(0, np.minimum(py + ph, gy + gh) - np.maximum(py, gy)))
    union = pw * ph + gw * gh - inter
    hit = np.divide(inter, union, out=np.zeros(len(a)), where=union > 0) >= iou
    return a[hit], b[hit]


def staying(boxes: np.ndarray, sizes: np.ndarray, iou: float) -> np.ndarray:
    """Whether each box stays beside those before it in its group."""
    stays = np.ones(boxes.shape[1], bool)
    ends, chunk = np.cumsum(sizes), np.cumsum(sizes * (sizes - 1) // 2) // PAIRS
    cuts = np.flatnonzero(np.diff(chunk, prepend=-1, append=-1))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        begin, end = ends[low] - sizes[low], ends[high - 1]
        earlier, later = _conflicts(boxes[:, begin:end], sizes[low:high], iou)
        while len(earlier):  # who has nobody undecided before them stays, and those in conflict with them go
            waits, goes = np.zeros((2, end - begin), bool)
            waits[later] = True
            goes[later[~waits[earlier]]] = True
            stays[begin:end] &= ~goes
            open_ = ~(goes[earlier] | goes[later])
            earlier, later = earlier[open_], later[open_]
    return stays


def _settle(iou: float):
    def run(batches):
        for batch in batches:
            best = batch.column("best")
            sizes, rows = best.value_lengths().to_numpy().astype(np.int64), best.flatten()
            stays = staying(np.stack([rows.field(c).to_numpy(zero_copy_only=False) for c in BOX]), sizes, iou)
            offsets = np.append(0, np.cumsum(stays))[np.append(0, np.cumsum(sizes))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows.filter(pa.array(stays)))],
                batch.schema.names)
    return run


def merge_results(preds: DataFrame, iou: float = 0.5, block: int = GROUP_LIMIT_THRESHOLD) -> DataFrame:
    """One result from those of all models, without double boxes.

    By descending score (then model and position) a prediction stays unless its IoU
    with one of its image and class that stays is ``iou`` or more. Of equal boxes
    only the first can stay, so the others take no part.

    The first ``block`` boxes of every image and class are settled at once, then
    those behind them that none of the staying ones displaces, and so on. Boxes are
    compared with staying ones only, which are few however many an image has.
    """
    preds = preds.withColumnRenamed("pred_category", "category_id")
    turn = F.struct((-F.col("score")).alias("down"), "model", "pred_pos")
    ship_package(preds.sparkSession)
    boxes = _stored(preds.groupBy(*PLACE).agg(F.min(turn).alias("turn")))
    group = ["image_id", "category_id"]
    kept = boxes.where("category_id is null").select(*group, "turn", *BOX)  # of no class, so of no common one
    left = boxes.where("category_id is not null")
    while not left.isEmpty():
        ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("turn")))
        best = ranked.where(F.col("rank") <= block).groupBy(*group).agg(
            F.sort_array(F.collect_list(F.struct("turn", *BOX))).alias("best")).select(
            *group, F.when(F.size("best") == block, F.element_at("best", -1)["turn"]).alias("last"), "best")
        stay = _stored(best.mapInArrow(_settle(iou), best.schema).select(*group, "last", F.inline("best")))
        kept = kept.unionByName(stay.drop("last"))
        full = stay.where("last is not null")
        behind = left.join(full.select(*group, "last").distinct(), group).where(F.col("turn") > F.col("last")).drop("last")
        staying = _other(full).withColumnsRenamed({"image_id": "image", "category_id": "category"})
        left = _stored(behind.join(staying, (F.col("image_id") == F.col("image")) & (F.col("category_id") == F.col("category"))
                                   & (iou_expr() >= iou), "left_anti"))
    return kept.select("turn.model", "turn.pred_pos", *group, F.array(*BOX).alias("bbox"), (-F.col("turn.down")).alias("score"))
