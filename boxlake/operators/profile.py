"""Profiling of raw frame labels: the flat box table and the distributions behind each chart."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxlake.functions.geometry import FRAME_HEIGHT, FRAME_WIDTH
from boxlake.functions.ordering import exact_quantiles, top_n

SCENE_KEYS = ("weather", "scene", "timeofday")
BOX_KEY = ["split", "frame_pos", "label_pos"]


def scene_value(attributes: Column, key: str, default: str | None = "unknown") -> Column:
    """Value of one scene attribute; ``default`` when the key or the whole map is missing."""
    v = F.try_element_at(attributes, F.lit(key))
    return v if default is None else F.coalesce(v, F.lit(default))


def frame_records(frames: DataFrame, splits: Sequence[str] | None = None) -> DataFrame:
    """One row per frame record with scene attributes as columns and label counts.

    When ``splits`` is given, every requested split must hold at least one
    record; a missing split is an error rather than a silently empty result.
    """
    if splits:
        frames = frames.where(F.col("split").isin(list(splits)))
        present = {r[0] for r in frames.select("split").distinct().collect()}
        missing = sorted(set(splits) - present)
        if missing:
            raise ValueError(f"no frame records for split(s): {', '.join(missing)}")
    # Field arrays keep the scan to the boxes and polygons (label attributes are not read).
    boxes = F.col("labels.box2d")
    polys = F.col("labels.poly2d")
    return frames.select(
        "split", "frame_pos", "name",
        *[scene_value(F.col("attributes"), k).alias(k) for k in SCENE_KEYS],
        F.coalesce(F.size(boxes), F.lit(0)).cast("int").alias("n_labels"),
        F.coalesce(F.size(F.filter(boxes, lambda b: b.isNotNull())), F.lit(0)).cast("int").alias("n_boxes"),
        F.coalesce(F.size(F.filter(polys, lambda p: p.isNotNull())), F.lit(0)).cast("int").alias("n_polygons"),
    )


def flatten_boxes(frames: DataFrame, width: float = FRAME_WIDTH, height: float = FRAME_HEIGHT) -> DataFrame:
    """One row per label with a ``box2d``, with geometry and centres; no clipping.

    ``label_pos`` is the label's position in the frame's list, polygon labels
    included, so (split, frame_pos, label_pos) identifies a box.
    """
    # Only id, category and box of each label are read; polygons and attributes are pruned.
    slim = F.arrays_zip(F.col("labels.id").alias("id"), F.col("labels.category").alias("category"),
                        F.col("labels.box2d").alias("box2d"))
    exploded = frames.select("split", "frame_pos", "name", F.posexplode(slim).alias("label_pos", "label"))
    boxes = exploded.where(F.col("label.box2d").isNotNull())
    b = F.col("label.box2d")
    w = F.greatest(b["x2"] - b["x1"], F.lit(0.0))
    h = F.greatest(b["y2"] - b["y1"], F.lit(0.0))
    out = boxes.select(
        "split", "frame_pos", F.col("label_pos").cast("int").alias("label_pos"),
        F.concat_ws("_", "split", F.col("frame_pos").cast("string")).alias("image_id"),
        F.col("name").alias("file_name"),
        F.coalesce(F.col("label.category"), F.lit("unknown")).alias("category_name"),
        F.coalesce(F.col("label.id"), F.lit(-1).cast("long")).alias("annotation_id"),
        b["x1"].alias("bbox_x"), b["y1"].alias("bbox_y"), w.alias("bbox_w"), h.alias("bbox_h"),
    )
    out = out.withColumns({
        "area": F.col("bbox_w") * F.col("bbox_h"),
        "aspect_ratio": F.when(F.col("bbox_h") > 0, F.col("bbox_w") / F.col("bbox_h")).otherwise(F.lit(0.0)),
        "center_x": F.col("bbox_x") + F.col("bbox_w") / 2,
        "center_y": F.col("bbox_y") + F.col("bbox_h") / 2,
    })
    return out.withColumns({
        "norm_center_x": F.col("center_x") / F.lit(float(width)),
        "norm_center_y": F.col("center_y") / F.lit(float(height)),
    })


def filter_boxes(boxes: DataFrame, split: str | None = None, category: str | None = None) -> DataFrame:
    """Keep one split, one class, or both (exact, case-sensitive match)."""
    if split is not None:
        boxes = boxes.where(F.col("split") == split)
    if category is not None:
        boxes = boxes.where(F.col("category_name") == category)
    return boxes


def dataset_summary(boxes: DataFrame) -> DataFrame:
    """Images holding boxes, boxes and classes: one 'all' row and one row per split."""
    agg = boxes.rollup("split").agg(
        F.count_distinct("image_id").alias("n_images"),
        F.count(F.lit(1)).alias("n_boxes"),
        F.count_distinct("category_name").alias("n_classes"),
        F.grouping("split").alias("_g"))
    return agg.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("split")).alias("scope"),
                      "n_images", "n_boxes", "n_classes")


def distinct_classes(boxes: DataFrame) -> DataFrame:
    """Sorted distinct class names (binary order, i.e. by code point)."""
    names = boxes.select("category_name").distinct()
    return names.withColumn("ordinal", F.row_number().over(Window.orderBy("category_name")).cast("int"))


def class_distribution(boxes: DataFrame, splits: Sequence[str] = ("train", "val")) -> DataFrame:
    """Boxes per class in each split, zero-filled, ranked by ascending total."""
    counts = boxes.groupBy("category_name").agg(
        *[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in splits])
    total = sum((F.col(f"n_{s}") for s in splits), F.lit(0).cast("long"))
    counts = counts.withColumn("n_total", total)
    return counts.withColumn("ordinal", F.row_number().over(
        Window.orderBy("n_total", "category_name")).cast("int"))


# Histogram and density presets: (name, value expression, grouping, bins).
def _log_area() -> Column:
    return F.log10(F.greatest(F.col("area"), F.lit(1.0)))


PRESETS = [
    ("log_area", _log_area, False, 120),
    ("aspect", lambda: F.least(F.col("aspect_ratio"), F.lit(10.0)), False, 120),
    ("class_log_area", _log_area, True, 60),
    ("class_aspect", lambda: F.least(F.col("aspect_ratio"), F.lit(8.0)), True, 60),
]


def preset_values(boxes: DataFrame) -> DataFrame:
    """Long table (preset, split, category_name, bins, v) of the four profiling presets, in one scan."""
    presets = F.array(*[
        F.struct(F.lit(name).alias("preset"),
                 (F.col("category_name") if by_class else F.lit(None).cast("string")).alias("category_name"),
                 F.lit(bins).alias("bins"), value().alias("v"))
        for name, value, by_class, bins in PRESETS])
    return boxes.select("split", F.explode(presets).alias("p")).select(
        "p.preset", "split", "p.category_name", "p.bins", "p.v")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null = null as a match (group keys such as a null class are real groups)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def equal_width_histogram(values: DataFrame, group_cols: Sequence[str], value_col: str = "v",
                          bins_col: str = "bins") -> DataFrame:
    """Equal-width density histogram per group over the group's own [min, max].

    A constant group uses [v - 0.5, v + 0.5]. Bins are half-open except the
    last; edges are ``lo + i * width`` like numpy's, and each value is placed
    by comparing it with those edges. Empty bins are kept. Only per-group
    (min, max, n) reach the second pass, so no group is gathered in one task.
    """
    g = list(group_cols)
    stats = values.groupBy(*g).agg(F.min(value_col).alias("_min"), F.max(value_col).alias("_max"),
                                   F.count(F.lit(1)).alias("_n"), F.first(bins_col).alias("_bins"))
    stats = stats.withColumns({
        "_lo": F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")),
        "_hi": F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")),
    }).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))

    def edge(i: Column) -> Column:
        return F.when(i >= F.col("_bins"), F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_step"))

    v = F.col(value_col)
    joined = join_null_safe(values.select(*g, value_col), F.broadcast(stats), g)  # a row per group
    raw = F.floor((v - F.col("_lo")) * (F.col("_bins") / (F.col("_hi") - F.col("_lo"))))
    i0 = F.least(F.greatest(raw, F.lit(0)), F.col("_bins") - 1)
    placed = joined.withColumn("_i0", i0)
    placed = placed.withColumn("_i1", F.when(v < edge(F.col("_i0")), F.col("_i0") - 1).otherwise(F.col("_i0")))
    placed = placed.withColumn("bin", F.when(
        (v >= edge(F.col("_i1") + 1)) & (F.col("_i1") != F.col("_bins") - 1), F.col("_i1") + 1)
        .otherwise(F.col("_i1")).cast("int"))
    counts = placed.groupBy(*g, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(*g, "_lo", "_hi", "_step", "_bins", "_n",
                        F.explode(F.sequence(F.lit(0), F.col("_bins").cast("int") - 1)).alias("bin"))
    out = join_null_safe(grid, counts, [*g, "bin"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0).cast("long")))
    out = out.withColumns({"lo": edge(F.col("bin")), "hi": edge(F.col("bin") + 1)})
    return out.withColumn("density", F.col("n") / (F.col("_n") * (F.col("hi") - F.col("lo")))) \
              .drop("_lo", "_hi", "_step", "_bins", "_n")


def density_histograms(boxes: DataFrame) -> DataFrame:
    """Histograms of log area and aspect ratio, per split and per class and split."""
    vals = preset_values(boxes)
    return equal_width_histogram(vals, ["preset", "split", "category_name"]).select(
        "preset", "split", "category_name", "bin", "lo", "hi", "n", "density")


def kernel_density(boxes: DataFrame, grid: int = 200, cut: float = 3.0, reach: float = 39.0) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth on a 200-point grid, for the four presets.

    Identical values are first collapsed to (value, count). Each distinct
    value adds to the grid points within ``reach`` bandwidths of it: beyond
    39 the Gaussian term underflows to exactly 0 in doubles, so the sums are
    exact. Sums are combined map-side, so the shuffle carries at most
    groups x grid rows per task.
    """
    g = ["preset", "split", "category_name"]
    vals = preset_values(boxes)
    stats = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_s"),
                                 F.min("v").alias("_min"), F.max("v").alias("_max"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_b", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumns({"_x0": F.col("_min") - cut * F.col("_b"), "_x1": F.col("_max") + cut * F.col("_b")})
    stats = stats.withColumn("_dx", (F.col("_x1") - F.col("_x0")) / (grid - 1))
    distinct = vals.groupBy(*g, "v").agg(F.count(F.lit(1)).alias("_w"))
    j = join_null_safe(distinct, F.broadcast(stats), g)  # a row per group
    k_lo = F.greatest(F.lit(0), F.ceil((F.col("v") - reach * F.col("_b") - F.col("_x0")) / F.col("_dx")))
    k_hi = F.least(F.lit(grid - 1), F.floor((F.col("v") + reach * F.col("_b") - F.col("_x0")) / F.col("_dx")))
    pts = j.select(*g, "v", "_w", "_b", "_n", "_x0", "_x1", "_dx",
                   F.explode(F.sequence(k_lo.cast("int"), k_hi.cast("int"))).alias("point"))
    x = F.when(F.col("point") == grid - 1, F.col("_x1")).otherwise(F.col("_x0") + F.col("point") * F.col("_dx"))
    z = (x - F.col("v")) / F.col("_b")
    contrib = F.col("_w") * F.exp(-(z * z) / 2)
    sums = pts.groupBy(*g, "point").agg(F.sum(contrib).alias("_sum"))
    full = stats.select(*g, "_n", "_b", "_x0", "_x1", "_dx",
                        F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
    out = join_null_safe(full, sums, [*g, "point"], "left")
    out = out.withColumn("x", x).withColumn(
        "density", F.coalesce(F.col("_sum"), F.lit(0.0)) / (F.col("_n") * F.col("_b") * math.sqrt(2 * math.pi)))
    return out.select(*g, F.col("point").cast("int"), "x", "density")


def area_quartiles(boxes: DataFrame) -> DataFrame:
    """Quartiles of log10(max(area, 1)) per class and split; classes ranked by pooled median."""
    vals = boxes.select("category_name", "split", *[c for c in ("frame_pos", "label_pos")],
                        _log_area().alias("v"))
    per = exact_quantiles(vals, ["category_name", "split"], "v",
                          {"q1": 0.25, "median": 0.5, "q3": 0.75}, tie_cols=["split", "frame_pos", "label_pos"],
                          with_count="n")
    pooled = exact_quantiles(vals, ["category_name"], "v", {"_pooled": 0.5},
                             tie_cols=["split", "frame_pos", "label_pos"])
    ranks = pooled.withColumn("class_rank", F.row_number().over(
        Window.orderBy("_pooled", "category_name")).cast("int")).drop("_pooled")
    return per.join(ranks, "category_name").select(
        "category_name", "split", F.col("n").cast("long"), "q1", "median", "q3", "class_rank")


def approx_area_quartiles(boxes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of log area per class and split from bounded-memory sketches.

    ``percentile_approx`` keeps a fixed-size summary per group and returns a
    value of the group whose rank error is at most n / accuracy.
    """
    vals = boxes.select("category_name", "split", _log_area().alias("v"))
    q = vals.groupBy("category_name", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("category_name", "split", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def class_cooccurrence(boxes: DataFrame) -> DataFrame:
    """Images holding each ordered pair of classes, over the full zero-filled class grid.

    Each image is reduced to its sorted set of classes; identical sets are
    counted together, and pairs are expanded per distinct set rather than per
    image, so the pair expansion never sees more rows than there are sets.
    """
    sets = (boxes.groupBy("image_id").agg(F.array_sort(F.collect_set("category_name")).alias("classes"))
            .groupBy("classes").agg(F.count(F.lit(1)).alias("n_images")))
    pairs = (sets.select(F.explode("classes").alias("class_a"), "classes", "n_images")
             .select("class_a", F.explode("classes").alias("class_b"), "n_images")
             .groupBy("class_a", "class_b").agg(F.sum("n_images").alias("n")))
    names = boxes.select("category_name").distinct().agg(F.collect_list("category_name").alias("names"))
    grid = (names.select(F.explode("names").alias("class_a"), "names")
            .select("class_a", F.explode("names").alias("class_b")))
    return grid.join(pairs, ["class_a", "class_b"], "left").select(
        "class_a", "class_b", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"))


def spatial_heatmap(boxes: DataFrame, cell: float = 20.0, width: float = FRAME_WIDTH,
                    height: float = FRAME_HEIGHT) -> DataFrame:
    """Box centres per 20-pixel cell, for all classes ('all') and per class; empty cells omitted."""
    nx, ny = int(width // cell), int(height // cell)
    inside = boxes.where(F.col("center_x").between(0, width) & F.col("center_y").between(0, height))
    cells = inside.select(
        "category_name",
        F.least(F.floor(F.col("center_x") / cell), F.lit(nx - 1)).cast("int").alias("cell_x"),
        F.least(F.floor(F.col("center_y") / cell), F.lit(ny - 1)).cast("int").alias("cell_y"))
    per_class = cells.groupBy("category_name", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))
    overall = per_class.groupBy("cell_x", "cell_y").agg(F.sum("n").alias("n")).withColumn("scope", F.lit("all"))
    return overall.select("scope", "cell_x", "cell_y", "n").unionByName(
        per_class.select(F.col("category_name").alias("scope"), "cell_x", "cell_y", "n"))


def instances_per_image(boxes: DataFrame, max_bins: int = 50) -> DataFrame:
    """Density histogram of per-image instance counts, per class and split."""
    k = boxes.groupBy("category_name", "split", "image_id").agg(F.count(F.lit(1)).cast("double").alias("v"))
    mx = k.groupBy("category_name", "split").agg(F.max("v").cast("long").alias("max_count"))
    k = k.join(F.broadcast(mx), ["category_name", "split"]).withColumn("bins", F.least(F.col("max_count"), F.lit(max_bins)))
    hist = equal_width_histogram(k, ["category_name", "split"])
    return hist.join(F.broadcast(mx), ["category_name", "split"]).select(
        "category_name", "split", "bin", "lo", "hi", F.col("n").alias("n_images"), "density", "max_count")


def detections_cdf(boxes: DataFrame) -> DataFrame:
    """Empirical CDF of boxes per image for each split, with the truncated median.

    Works on the count-of-counts table (one row per split and distinct count),
    which stays small however many images there are.
    """
    per_image = boxes.groupBy("split", "image_id").agg(F.count(F.lit(1)).alias("n_boxes"))
    freq = per_image.groupBy("split", "n_boxes").agg(F.count(F.lit(1)).alias("_f"))
    w = Window.partitionBy("split").orderBy("n_boxes")
    freq = freq.withColumns({
        "_cum": F.sum("_f").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_tot": F.sum("_f").over(Window.partitionBy("split")),
    })
    freq = freq.withColumn("cum_fraction", F.col("_cum") / F.col("_tot"))
    # Median: the values at 0-based positions floor((N-1)/2) and ceil((N-1)/2).
    lo_pos = F.floor((F.col("_tot") - 1) / 2)
    hi_pos = F.ceil((F.col("_tot") - 1) / 2)
    start = F.col("_cum") - F.col("_f")
    med = freq.groupBy("split").agg(
        F.min(F.when((start <= lo_pos) & (lo_pos < F.col("_cum")), F.col("n_boxes"))).alias("_a"),
        F.min(F.when((start <= hi_pos) & (hi_pos < F.col("_cum")), F.col("n_boxes"))).alias("_b"))
    med = med.select("split", F.floor((F.col("_a") + F.col("_b")) / 2.0).cast("long").alias("median"))
    return freq.join(med, "split").select("split", "n_boxes", "cum_fraction", "median")


def sample_per_class(boxes: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Up to ``n`` boxes per class drawn by a seeded hash order, with log area and marker size."""
    keyed = boxes.withColumn("_h", F.xxhash64(F.lit(seed), "split", "frame_pos", "label_pos"))
    picked = top_n(keyed, ["category_name"], ["_h", *BOX_KEY], n, salt_cols=BOX_KEY)
    log_area = _log_area()
    return picked.select(
        "category_name", "split", "frame_pos", "label_pos",
        (F.col("bbox_x") + F.col("bbox_w") / 2).alias("center_x"),
        (F.col("bbox_y") + F.col("bbox_h") / 2).alias("center_y"),
        "bbox_w", "bbox_h", log_area.alias("log_area"),
        F.least(F.greatest(3 * log_area, F.lit(2.0)), F.lit(30.0)).alias("marker"))


def scene_distribution(records: DataFrame) -> DataFrame:
    """Frames and boxes per split, scene attribute and value, with the value's share of the split's frames.

    ``records`` is the output of ``frame_records``. It shows which weather,
    scene and time-of-day slices hold enough frames to be evaluated on
    their own.
    """
    long = records.select("split", "n_boxes", F.explode(F.array(*[
        F.struct(F.lit(k).alias("attribute"), F.col(k).alias("value")) for k in SCENE_KEYS])).alias("a"))
    per = long.groupBy("split", "a.attribute", "a.value").agg(
        F.count(F.lit(1)).alias("n_frames"), F.sum("n_boxes").cast("long").alias("n_boxes"))
    totals = records.groupBy("split").agg(F.count(F.lit(1)).alias("_t"))
    return per.join(totals, "split").select(
        "split", "attribute", "value", "n_frames", "n_boxes", (100.0 * F.col("n_frames") / F.col("_t")).alias("pct"))
