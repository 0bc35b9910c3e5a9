"""COCO box evaluation: per-image matching, precision accumulation and the standard metrics.

Plan, and why it scales:

1. Predictions are cut to the best 100 per (model, image, class) with a
   window group limit (map-side partial top-k, so a hot image never reaches
   one task whole).
2. Matching is per (model, image, class) and depends on nothing else, so it
   runs once for all 10 IoU levels and 4 area ranges. Each group is one row
   holding its pairs of a prediction and a GT that overlap enough; they are
   visited once for all levels and ranges. A prediction's outcome at every
   (area range, IoU level) is packed into two 40-bit masks: matched to a
   counted GT (true positive) and matched to an ignored GT.
3. Accumulation orders a class's predictions by (score desc, image, rank).
   Precision at each true positive needs the false positives before it:
   those are the in-range predictions before it minus the matched in-range
   predictions before it. Both are exclusive running sums computed by
   ``running_sums`` (range-partitioned, so the dominant class is spread over
   many tasks); the second runs only over matched predictions.
4. Each true positive lands in the highest recall point it reaches; the
   interpolated precision at point i is the maximum over points >= i, a
   running maximum over at most 101 rows per (class, level, range, cap).

Grouping columns (model, and optionally a slice such as attribute/value)
pass through every step, so slice metrics reuse the same matching.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlake.functions.grids import AREA_BOUNDS, AREA_NAMES, EPS, IOU_LEVELS, MAX_DETS
from boxlake.functions.ordering import running_sums
from boxlake.operators.matching import iou_expr
from boxlake.session import boxlake_session, ship_package

N_IOU = len(IOU_LEVELS)
N_AREA = len(AREA_NAMES)
N_POINTS = 101
METRICS = ["ap", "ap50", "ap75", "ap_small", "ap_medium", "ap_large",
           "ar1", "ar10", "ar100", "ar_small", "ar_medium", "ar_large"]


def ranked_detections(preds: DataFrame, max_det: int = 100) -> DataFrame:
    """The best ``max_det`` predictions per (model, image, class), with their 1-based rank."""
    w = Window.partitionBy("model", "image_id", "pred_category").orderBy(F.col("score").desc(), "pred_pos")
    return preds.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_det)


def _match_batches(batches):
    """Outcome masks of the predictions of each (model, image, class) by rank; see the module docstring.

    A prediction takes, separately at every area range and IoU level, the free GT
    with the highest IoU, and an ignored one only if no counted one is left.
    """
    levels = np.minimum(np.array(IOU_LEVELS), 1 - 1e-10)
    bit = np.int64(1) << np.arange(N_AREA * N_IOU, dtype=np.int64).reshape(N_AREA, N_IOU)
    for batch in batches:
        pairs = batch.column("pairs")
        flat = pairs.flatten()
        rank, gt, iou, area, crowd = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(5))
        group = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
        order = np.lexsort((-gt, -iou, rank, group))
        rank, gt, iou, area, crowd, group = (x[order] for x in (rank, gt, iou, area, crowd, group))
        reached = np.where(iou[:, None] >= levels, bit.sum(0), 0).sum(1)
        ignored = sum(np.where(crowd | (area < lo) | (area > hi), own.sum(), 0) for own, (lo, hi) in zip(bit, AREA_BOUNDS, strict=True))
        first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (rank[1:] != rank[:-1]))[:len(group)])
        counted, passed = (reached & ~ignored).tolist(), (reached & ignored).tolist()
        box, shared = ((group.astype(np.int64) << 32) + gt).tolist(), crowd.tolist()
        taken: dict[int, int] = {}
        masks = []
        for low, high in zip(first.tolist(), [*first[1:].tolist(), len(group)], strict=True):
            found, done = [], 0
            for wanted in (counted, passed):
                before = done
                for i in range(low, high):
                    own = wanted[i] & ~done
                    if own and not shared[i]:
                        own &= ~taken.get(box[i], 0)
                        taken[box[i]] = taken.get(box[i], 0) | own
                    done |= own
                found.append(done ^ before)
            masks.append(found)
        ends = np.zeros(len(pairs) + 1, np.int64)
        np.maximum.at(ends, group + 1, rank)
        ends = np.cumsum(ends)
        bits = np.zeros((2, ends[-1]), np.int64)
        bits[:, ends[group[first]] + rank[first] - 1] = np.array(masks, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in bits)],
            ["model", "image_id", "pred_category", "tp", "ignored"])


def match_detections(gt: DataFrame, preds: DataFrame, max_det: int = 100) -> DataFrame:
    """Per-prediction outcome masks of COCO matching at every IoU level and area range.

    Only pairs that reach the lowest IoU level can match (crowd regions are
    measured against the prediction's area). Those of a model, image and class
    are matched together; every other prediction gets empty masks.
    """
    ranked = ranked_detections(preds, max_det)
    keys = ["model", "image_id", "pred_category"]
    boxes = gt.withColumn("g", F.row_number().over(Window.partitionBy("image_id", "gt_category").orderBy(
        "gt_pos", "gx", "gy", "gw", "gh", "gt_area", "iscrowd"))).withColumnRenamed("gt_category", "pred_category")
    edges = F.col("px") + F.col("py") + F.col("gx") + F.col("gy") + F.col("gw") + F.col("gh")
    crowd = F.col("iscrowd") != 0
    pairs = ranked.join(boxes, ["image_id", "pred_category"]).where(edges.isNotNull() & ~F.isnan(edges)).withColumn(
        "iou", iou_expr(crowd)).where(F.col("iou") >= float(min(IOU_LEVELS)))
    groups = pairs.groupBy(*keys).agg(F.collect_list(F.struct(
        "rank", "g", "iou", F.col("gt_area").cast("double"), crowd.alias("crowd"))).alias("pairs"))
    ship_package(boxlake_session(preds))
    types = {f.name: f.dataType.simpleString() for f in preds.schema}
    masks = groups.mapInArrow(_match_batches, ", ".join(f"{k} {types[k]}" for k in keys)
                              + ", tp array<bigint>, ignored array<bigint>")

    def mask(name: str):
        return F.coalesce(F.get(name, F.col("rank") - 1), F.lit(0).cast("long"))

    return ranked.join(masks, keys, "left").select(
        "model", "image_id", F.col("pred_category").alias("category_id"), F.col("rank").cast("int"), "pred_pos",
        "score", (F.col("pw") * F.col("ph")).alias("parea"), mask("tp").alias("tp_bits"), mask("ignored").alias("ig_bits"))


def _area_flags(area_col: str) -> list:
    return [((F.col(area_col) >= lo) & (F.col(area_col) <= hi)) for lo, hi in AREA_BOUNDS]


def gt_counts(gt: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Non-ignored GT per (group, class, area range): neither crowd nor out of the range."""
    flags = _area_flags("gt_area")
    rows = gt.select(*group_cols, F.col("gt_category").alias("category_id"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("area_index"), (f & (F.col("iscrowd") == 0)).alias("counted"))
        for i, f in enumerate(flags)])).alias("a"))
    return rows.groupBy(*group_cols, "category_id", "a.area_index").agg(
        F.count_if("a.counted").alias("npig"))


def accumulate(dets: DataFrame, npig: DataFrame, group_cols: Sequence[str], areas: Sequence[int] = range(N_AREA),
               caps: Sequence[int] = MAX_DETS, levels: Sequence[int] = range(N_IOU)) -> DataFrame:
    """Interpolated precision and final recall per (group, class, IoU level, area, cap, point).

    ``dets`` come from ``match_detections`` (plus any slice columns in
    ``group_cols``); ``npig`` from ``gt_counts`` with the same group columns
    (crossed with the models). Rows exist for every (group, class) with GT;
    precision and recall are null where the range holds no counted GT. Only the
    area ranges, detection caps and IoU levels asked for are accumulated.
    """
    npig = npig.where(F.col("area_index").isin(list(areas)))
    g = [*group_cols, "category_id"]
    inrange = _area_flags("parea")
    ind = {}
    for a in areas:
        for c in caps:
            ind[f"in_{a}_{c}"] = (inrange[a] & (F.col("rank") <= c)).cast("long")
    d = dets.withColumns(ind).withColumn("_neg_score", -F.col("score"))
    order = ["_neg_score", "image_id", "rank"]
    matched_any = (F.col("tp_bits") != 0) | (F.col("ig_bits") != 0)
    # In-range predictions before each row (needed only at matched rows).
    d = running_sums(d, g, order, list(ind), prefix="b_").where(matched_any)
    # One row per matched prediction and (area, level) at which it is matched.
    bits = F.array(*[F.lit(a * N_IOU + i) for a in areas for i in levels])
    k = F.explode(F.filter(bits, lambda k: F.getbit(F.col("tp_bits").bitwiseOR(F.col("ig_bits")), k) == 1)).alias("k")
    m = d.select(*g, *order, "parea", "tp_bits", *[f"b_{n}" for n in ind], k)
    m = m.withColumns({"iou_index": (F.col("k") % N_IOU).cast("int"), "area_index": (F.col("k") / N_IOU).cast("int")})
    is_tp = F.getbit("tp_bits", F.col("k")) == 1
    in_a = F.element_at(F.array(*[f.cast("long") for f in inrange]), F.col("area_index") + 1) == 1
    cols = {}
    for c in caps:
        cols[f"tp_{c}"] = (is_tp & (F.col("rank") <= c)).cast("long")
        cols[f"mi_{c}"] = (in_a & (F.col("rank") <= c)).cast("long")
        cols[f"a_{c}"] = F.element_at(F.array(*[F.col(f"b_in_{a}_{c}") if a in areas else F.lit(None) for a in range(N_AREA)]),
                                      F.col("area_index") + 1)
    # Only matched predictions remain (bounded by the GT count); cache them for the second pass.
    m = m.withColumns(cols).persist(StorageLevel.MEMORY_AND_DISK)
    m = running_sums(m, [*g, "iou_index", "area_index"], order,
                     [f"tp_{c}" for c in caps] + [f"mi_{c}" for c in caps], prefix="b_")
    # True positives per cap: precision and recall at the step they create.
    tp_rows = m.select(*g, "iou_index", "area_index", F.explode(F.array(*[
        F.struct(F.lit(c).alias("max_dets"), F.col(f"tp_{c}").alias("is_tp"),
                 (F.col(f"b_tp_{c}") + 1).alias("tp"), (F.col(f"a_{c}") - F.col(f"b_mi_{c}")).alias("fp"))
        for c in caps])).alias("s")).where(F.col("s.is_tp") == 1)
    tp_rows = tp_rows.select(*g, "iou_index", "area_index", "s.max_dets", "s.tp", "s.fp")
    tp_rows = tp_rows.join(F.broadcast(npig), [*g, "area_index"])  # a row per class, slice and area range
    tp_rows = tp_rows.withColumns({
        "prec": F.col("tp") / ((F.col("fp") + F.col("tp")).cast("double") + F.lit(EPS)),
        "rec": F.col("tp") / F.col("npig").cast("double")})
    i0 = F.least(F.lit(100), F.floor(F.col("rec") * 100)).cast("int")
    tp_rows = tp_rows.withColumn("_i0", i0).withColumn(
        "point", F.when(F.col("_i0") * 0.01 > F.col("rec"), F.col("_i0") - 1)
        .when((F.col("_i0") < 100) & ((F.col("_i0") + 1) * 0.01 <= F.col("rec")), F.col("_i0") + 1)
        .otherwise(F.col("_i0")))
    keys = [*g, "iou_index", "area_index", "max_dets"]
    best = tp_rows.groupBy(*keys, "point").agg(F.max("prec").alias("_p"))
    final = tp_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tp"))
    # Full grid from the GT side: every (group, class) with GT, all levels, ranges, caps and points.
    has_gt = npig.groupBy(*g).agg(F.max("npig").alias("_any"))
    grid = npig.join(has_gt.select(*g), g).select(
        *g, "area_index", "npig",
        F.explode(F.array(*[F.lit(i) for i in levels])).alias("iou_index"))
    grid = grid.select("*", F.explode(F.array(*[F.lit(c) for c in caps])).alias("max_dets"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(N_POINTS - 1))).alias("point"))
    out = grid.join(best, [*keys, "point"], "left").join(final, keys, "left")
    w = Window.partitionBy(*keys).orderBy(F.col("point").desc()).rowsBetween(Window.unboundedPreceding, 0)
    counted = F.col("npig") > 0
    out = out.withColumns({
        "precision": F.when(counted, F.coalesce(F.max("_p").over(w), F.lit(0.0))),
        "recall_final": F.when(counted, F.coalesce(F.col("_tp"), F.lit(0)) / F.col("npig").cast("double"))})
    return out.select(*g, "iou_index", F.element_at(F.array(*[F.lit(n) for n in AREA_NAMES]),
                                                    F.col("area_index") + 1).alias("area_range"),
                      "area_index", "max_dets", "point", "precision", "recall_final")


def per_class_metrics(acc: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The twelve metrics of each (group, class), averaged over levels and points where defined."""
    g = [*group_cols, "category_id"]
    p, r = F.col("precision"), F.col("recall_final")
    is_pt0 = F.col("point") == 0

    def sel(area: str, cap: int, level: int | None = None):
        cond = (F.col("area_range") == area) & (F.col("max_dets") == cap)
        return cond if level is None else cond & (F.col("iou_index") == level)

    return acc.groupBy(*g).agg(
        F.avg(F.when(sel("all", 100), p)).alias("ap"),
        F.avg(F.when(sel("all", 100, 0), p)).alias("ap50"),
        F.avg(F.when(sel("all", 100, 5), p)).alias("ap75"),
        F.avg(F.when(sel("small", 100), p)).alias("ap_small"),
        F.avg(F.when(sel("medium", 100), p)).alias("ap_medium"),
        F.avg(F.when(sel("large", 100), p)).alias("ap_large"),
        F.avg(F.when(sel("all", 1) & is_pt0, r)).alias("ar1"),
        F.avg(F.when(sel("all", 10) & is_pt0, r)).alias("ar10"),
        F.avg(F.when(sel("all", 100) & is_pt0, r)).alias("ar100"),
        F.avg(F.when(sel("small", 100) & is_pt0, r)).alias("ar_small"),
        F.avg(F.when(sel("medium", 100) & is_pt0, r)).alias("ar_medium"),
        F.avg(F.when(sel("large", 100) & is_pt0, r)).alias("ar_large"))


def summary_metrics(per_class: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Class means of the twelve metrics (classes where a metric is undefined left out), long form."""
    wide = per_class.groupBy(*group_cols).agg(*[F.avg(mt).alias(mt) for mt in METRICS])
    return wide.select(*group_cols, F.explode(F.array(*[
        F.struct(F.lit(mt).alias("metric"), F.col(mt).alias("value")) for mt in METRICS])).alias("s")) \
        .select(*group_cols, "s.metric", "s.value")


def evaluate(gt: DataFrame, preds: DataFrame, slices: DataFrame | None = None,
             slice_cols: Sequence[str] = (), models: DataFrame | None = None, areas: Sequence[int] = range(N_AREA),
             caps: Sequence[int] = MAX_DETS, levels: Sequence[int] = range(N_IOU)) -> tuple[DataFrame, list[str]]:
    """Precision table of the COCO evaluation, optionally per slice of images.

    ``slices`` maps image_id to slice columns (one row per image and slice);
    every image of a slice counts, with or without boxes. ``models`` lists the
    models that get a result, with or without predictions (default: those of ``preds``).
    """
    # Matched once and cached: the accumulation reads it several times.
    dets = match_detections(gt, preds).persist(StorageLevel.MEMORY_AND_DISK)
    models = models if models is not None else preds.select("model").distinct()
    gcols = ["model", *slice_cols]
    gtx = gt
    if slices is not None:
        dets = dets.join(slices, "image_id")
        gtx = gt.join(slices, "image_id")
    npig = gt_counts(gtx, slice_cols).crossJoin(F.broadcast(models))
    return accumulate(dets, npig, gcols, areas, caps, levels), gcols


def outcome_rows(dets: DataFrame) -> DataFrame:
    """One row per ranked prediction, IoU level and area range with its COCO outcome.

    'tp': matched to a counted GT; 'ignored': matched to an ignored GT or
    unmatched and outside the area range; 'fp': unmatched within the range.
    """
    inrange = _area_flags("parea")
    k = F.explode(F.sequence(F.lit(0), F.lit(N_AREA * N_IOU - 1))).alias("k")
    rows = dets.select("model", "image_id", "category_id", "pred_pos", "rank", "score", "parea", "tp_bits",
                       "ig_bits", k)
    a = (F.col("k") / N_IOU).cast("int")
    in_a = F.element_at(F.array(*[f for f in inrange]), a + 1)
    outcome = (F.when(F.getbit("tp_bits", F.col("k")) == 1, "tp")
               .when(F.getbit("ig_bits", F.col("k")) == 1, "ignored")
               .when(in_a, "fp").otherwise("ignored"))
    return rows.select("model", "image_id", "category_id", "pred_pos", "rank", "score",
                       (F.col("k") % N_IOU).cast("int").alias("iou_index"),
                       F.element_at(F.array(*[F.lit(n) for n in AREA_NAMES]), a + 1).alias("area_range"),
                       outcome.alias("outcome"))
