"""Anomalous frame labels: extreme boxes, crowded images, fences and an isolation forest.

Every detector runs per class with the splits pooled. Work is expressed as
aggregations and joins over the flat box table of ``profile.flatten_boxes``;
per-class statistics (quantile fences, centroids, fitted trees) are the only
state that is small enough to broadcast, and no class is ever gathered into
one task: top-k cuts are salted, quantiles come from distributed order
statistics, and the forest is grown on small samples and scored in parallel.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxlake.functions.ordering import exact_quantiles, top_n
from boxlake.session import boxlake_session, ship_package

BOX_KEY = ["split", "frame_pos", "label_pos"]

# Flag types of the extreme-box detector: (flag_type, sort column, descending, reason prefix).
EXTREME_FLAGS = [
    ("largest", "area", True, "LARGEST"),
    ("smallest", "area", False, "SMALLEST"),
    ("tallest", "aspect_ratio", False, "TALLEST (skinny)"),
    ("widest", "aspect_ratio", True, "WIDEST (flat)"),
]

# Features the isolation forest is grown on.
FOREST_FEATURES = ["area", "aspect_ratio", "bbox_w", "bbox_h", "norm_center_x", "norm_center_y"]


def extreme_boxes(boxes: DataFrame, k: int = 3) -> DataFrame:
    """Per class, the k largest, smallest, tallest (lowest ratio) and widest boxes.

    One scan of the box table feeds all four orderings: each box is expanded
    to one row per flag type carrying its signed sort key, and a salted top-k
    per (class, flag type) keeps the hot class spread over many tasks.
    """
    flags = F.array(*[
        F.struct(F.lit(name).alias("flag_type"),
                 (-F.col(col) if desc else F.col(col)).alias("key"),
                 F.lit(prefix).alias("prefix"))
        for name, col, desc, prefix in EXTREME_FLAGS])
    expanded = boxes.select("category_name", *BOX_KEY, "area", "aspect_ratio",
                            F.explode(flags).alias("f")).select(
        "category_name", *BOX_KEY, "area", "aspect_ratio", "f.flag_type", "f.key", "f.prefix")
    ranked = top_n(expanded, ["category_name", "flag_type"], ["key", *BOX_KEY], k, salt_cols=BOX_KEY)
    return ranked.select(
        "category_name", "flag_type", F.col("rank").cast("int"), *BOX_KEY, "area", "aspect_ratio",
        F.concat_ws(" ", "prefix", "category_name").alias("reason"))


def most_crowded_image(boxes: DataFrame) -> DataFrame:
    """Per class, every box of the class in the image holding most of them.

    Ties go to the smallest image id compared as a string. Only the per-image
    counts are aggregated (map-side combined); the winner per class is a tiny
    table joined back to the boxes.
    """
    per_image = boxes.groupBy("category_name", "image_id").agg(F.count(F.lit(1)).alias("n"))
    best = per_image.groupBy("category_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("image_id"))).alias("b"))
    best = best.select("category_name", F.col("b.image_id").alias("image_id"), (-F.col("b.neg_n")).alias("n"))
    out = boxes.join(F.broadcast(best), ["category_name", "image_id"])
    return out.select(
        "category_name", "image_id", *BOX_KEY, "n",
        F.format_string("CROWDED (%d %s instances in one image)", F.col("n"), F.col("category_name"))
        .alias("reason"))


def _long_features(boxes: DataFrame, features: list[str]) -> DataFrame:
    return boxes.select("category_name", *BOX_KEY, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("fv")).select("category_name", *BOX_KEY, "fv.feature", "fv.value")


def iqr_outliers(boxes: DataFrame, m: float = 1.5) -> DataFrame:
    """Boxes whose area or aspect ratio lies strictly outside [Q1 - m*IQR, Q3 + m*IQR] of the class."""
    vals = _long_features(boxes, ["area", "aspect_ratio"])
    q = exact_quantiles(vals, ["category_name", "feature"], "value", {"q1": 0.25, "q3": 0.75},
                        tie_cols=BOX_KEY)
    fences = q.select("category_name", "feature",
                      (F.col("q1") - m * (F.col("q3") - F.col("q1"))).alias("lower"),
                      (F.col("q3") + m * (F.col("q3") - F.col("q1"))).alias("upper"))
    flagged = vals.join(F.broadcast(fences), ["category_name", "feature"])
    flagged = flagged.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
    return flagged.select("category_name", "feature", *BOX_KEY, "value", "lower", "upper")


def position_outliers(boxes: DataFrame, m: float = 1.5, k: int = 3) -> DataFrame:
    """Per class, the k boxes farthest from the class's mean centre among those outside the
    5th/95th-percentile fences on either centre coordinate."""
    vals = _long_features(boxes, ["center_x", "center_y"])
    q = exact_quantiles(vals, ["category_name", "feature"], "value", {"p5": 0.05, "p95": 0.95},
                        tie_cols=BOX_KEY)
    spread = F.col("p95") - F.col("p5")
    fences = q.select("category_name", "feature", (F.col("p5") - m * spread).alias("lo"),
                      (F.col("p95") + m * spread).alias("hi"))
    fences = fences.groupBy("category_name").pivot("feature", ["center_x", "center_y"]).agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    means = boxes.groupBy("category_name").agg(F.avg("center_x").alias("mean_x"),
                                               F.avg("center_y").alias("mean_y"))
    stats = fences.join(means, "category_name")
    cand = boxes.select("category_name", *BOX_KEY, "center_x", "center_y").join(F.broadcast(stats), "category_name")
    outside = ((F.col("center_x") < F.col("center_x_lo")) | (F.col("center_x") > F.col("center_x_hi"))
               | (F.col("center_y") < F.col("center_y_lo")) | (F.col("center_y") > F.col("center_y_hi")))
    cand = cand.where(outside).withColumn(
        "distance", F.sqrt(F.pow(F.col("center_x") - F.col("mean_x"), 2) + F.pow(F.col("center_y") - F.col("mean_y"), 2)))
    ranked = top_n(cand.withColumn("_neg", -F.col("distance")), ["category_name"], ["_neg", *BOX_KEY], k,
                   salt_cols=BOX_KEY)
    return ranked.select(
        "category_name", F.col("rank").cast("int"), *BOX_KEY, "center_x", "center_y", "distance",
        F.format_string("POSITION outlier %s (cx=%d, cy=%d)", F.col("category_name"),
                        F.bround("center_x", 0).cast("long"), F.bround("center_y", 0).cast("long")).alias("reason"))


# ---------------------------------------------------------------------------
# Isolation forest (Liu, Ting and Zhou, ICDM 2008)
# ---------------------------------------------------------------------------

def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, list]:
    """Grow one isolation tree on ``x`` (rows by features) and return it as flat node arrays."""
    feature, threshold, left, right, leaf_value = [], [], [], [], []

    def node(rows: np.ndarray, depth: int) -> int:
        idx = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        leaf_value.append(0.0)
        sub = x[rows]
        if depth >= max_depth or len(rows) <= 1:
            leaf_value[idx] = depth + _c(len(rows))
            return idx
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            leaf_value[idx] = depth + _c(len(rows))
            return idx
        f = int(usable[rng.integers(usable.size)])
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        feature[idx], threshold[idx] = f, t
        left[idx] = node(rows[go_left], depth + 1)
        right[idx] = node(rows[~go_left], depth + 1)
        return idx

    node(np.arange(len(x)), 0)
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "leaf_value": leaf_value}


_TREE_SCHEMA = T.StructType([
    T.StructField("category_name", T.StringType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("sample_size", T.IntegerType()),
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("leaf_value", T.ArrayType(T.DoubleType())),
])


def fit_isolation_forest(boxes: DataFrame, n_trees: int = 100, max_samples: int = 256, seed: int = 42,
                         min_boxes: int = 10) -> DataFrame:
    """Fit one isolation forest per class with at least ``min_boxes`` boxes; one row per tree.

    Each class gives one random pool, the boxes with the smallest seeded hashes,
    which is large enough for all trees together. Every tree draws its
    ``min(max_samples, n)`` boxes from the pool. A per-class Bernoulli filter
    thins the boxes first, so hardly more than a pool is shuffled per class.
    """
    most = n_trees * max_samples
    counts = boxes.groupBy("category_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_boxes)
    draw = (F.abs(F.xxhash64(F.lit(seed), *BOX_KEY)) % F.lit(1 << 40)) / float(1 << 40)
    pool = (boxes.select("category_name", *BOX_KEY, *FOREST_FEATURES, draw.alias("_u"))
            .join(F.broadcast(counts), "category_name").where(F.col("_u") < 1.2 * most / F.col("_n")))
    sample = top_n(pool, ["category_name"], ["_u", *BOX_KEY], most, salt_cols=BOX_KEY, rank_col="_r")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        # One class: at most n_trees * max_samples rows reach this task.
        cls = pdf["category_name"].iloc[0]
        x = pdf.sort_values("_r")[FOREST_FEATURES].to_numpy(dtype=np.float64)
        size = min(max_samples, len(x))
        depth = int(math.ceil(math.log2(max(size, 2))))
        out = []
        for tree in range(n_trees):
            rng = np.random.default_rng([seed, tree, zlib.crc32(cls.encode("utf-8"))])
            own = x[rng.choice(len(x), size, replace=False)]
            out.append({"category_name": cls, "tree": tree, "sample_size": size, **_grow_tree(own, rng, depth)})
        return pd.DataFrame(out)

    ship_package(boxlake_session(boxes))
    return sample.groupBy("category_name").applyInPandas(fit, schema=_TREE_SCHEMA)


def forest_scores(boxes: DataFrame, n_trees: int = 100, max_samples: int = 256, seed: int = 42,
                  min_boxes: int = 10) -> DataFrame:
    """Anomaly score ``2^(-E[h]/c(s))`` of every box of every class that has a forest.

    The fitted trees (a few hundred nodes each, 100 per class) are the only
    state brought to the driver; they are shipped to every scoring task, which
    scores its Arrow batches with vectorised tree walks.
    """
    rows = fit_isolation_forest(boxes, n_trees, max_samples, seed, min_boxes).collect()
    forests: dict[str, list] = {}
    for r in rows:
        feature = np.array(r["feature"], dtype=np.int64)
        leaf, own = feature < 0, np.arange(len(feature))
        # Where to go from a node: right, or left if the value is below the threshold. Leaves lead to themselves.
        moves = np.stack([np.where(leaf, own, r["right"]), np.where(leaf, own, r["left"])], 1).ravel()
        forests.setdefault(r["category_name"], []).append((
            r["sample_size"], np.maximum(feature, 0), np.array(r["threshold"], dtype=np.float64), moves,
            np.array(r["leaf_value"], dtype=np.float64)))
    norms = {cls: _c(trees[0][0]) for cls, trees in forests.items()}

    def score(batches):
        for pdf in batches:
            pdf = pdf[pdf["category_name"].isin(forests.keys())]
            if pdf.empty:
                continue
            out = []
            for cls, part in pdf.groupby("category_name", sort=False):
                x = part[FOREST_FEATURES].to_numpy(dtype=np.float64).ravel()
                row = np.arange(len(part)) * len(FOREST_FEATURES)
                total = np.zeros(len(part))
                for size, feature, threshold, moves, leaf in forests[cls]:
                    at = np.zeros(len(part), dtype=np.int64)
                    for _ in range(math.ceil(math.log2(max(size, 2)))):
                        at = moves[2 * at + (x[row + feature[at]] < threshold[at])]
                    total += leaf[at]
                s = np.power(2.0, -(total / len(forests[cls])) / norms[cls])
                out.append(part[["category_name", *BOX_KEY]].assign(score=s))
            yield pd.concat(out)

    schema = "category_name string, split string, frame_pos bigint, label_pos int, score double"
    ship_package(boxlake_session(boxes))
    return boxes.select("category_name", *BOX_KEY, *FOREST_FEATURES).mapInPandas(score, schema)


def isolation_outliers(boxes: DataFrame, contamination: float = 0.05, seed: int = 42,
                       scores: DataFrame | None = None) -> DataFrame:
    """Boxes whose forest score lies strictly above their class's (1 - contamination) quantile."""
    if scores is None:  # one narrow row per box: cached, so that the cut and the flags don't score every box again
        scores = forest_scores(boxes, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    cut = exact_quantiles(scores, ["category_name"], "score", {"cut": 1.0 - contamination}, tie_cols=BOX_KEY)
    flagged = scores.join(F.broadcast(cut), "category_name").where(F.col("score") > F.col("cut"))
    return flagged.select("category_name", *BOX_KEY, "score")


def statistical_outliers(boxes: DataFrame, k: int = 3, m: float = 1.5, contamination: float = 0.05,
                         seed: int = 42) -> DataFrame:
    """Per class, up to 3k distinct boxes flagged by the IQR fences or the forest.

    Ranked by descending forest score, then by box key; classes too small for
    a forest are ranked by box key alone.
    """
    # Scores feed both the forest cut and the ranking; computed once and cached.
    scores = forest_scores(boxes, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    iqr = iqr_outliers(boxes, m).select("category_name", *BOX_KEY)
    iso = isolation_outliers(boxes, contamination, seed, scores=scores).select("category_name", *BOX_KEY)
    flagged = iqr.unionByName(iso).distinct()
    flagged = flagged.join(scores.select(*BOX_KEY, "score"), BOX_KEY, "left")
    flagged = flagged.withColumn("_neg", F.coalesce(-F.col("score"), F.lit(0.0)))
    ranked = top_n(flagged, ["category_name"], ["_neg", *BOX_KEY], 3 * k, salt_cols=BOX_KEY)
    return ranked.select("category_name", F.col("rank").cast("int"), *BOX_KEY,
                         F.concat(F.lit("OUTLIER "), F.col("category_name")).alias("reason"))


def anomaly_report(boxes: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """All seven flag types in one long table with reason text and the class box count."""
    cols = ["category_name", "flag_type", "rank", *BOX_KEY, "reason"]
    extreme = extreme_boxes(boxes, k).select(*cols)
    position = position_outliers(boxes, k=k).withColumn("flag_type", F.lit("position")).select(*cols)
    stats = statistical_outliers(boxes, k, seed=seed).withColumn("flag_type", F.lit("outlier")).select(*cols)
    crowded = most_crowded_image(boxes)
    # The crowded image of a class is one image; its boxes are few, so a plain window is fine.
    from pyspark.sql import Window
    crowded = crowded.withColumn("rank", F.row_number().over(
        Window.partitionBy("category_name").orderBy("frame_pos", "label_pos")).cast("int")) \
        .withColumn("flag_type", F.lit("crowded")).select(*cols)
    totals = boxes.groupBy("category_name").agg(F.count(F.lit(1)).alias("total_annotations"))
    report = extreme.unionByName(position).unionByName(stats).unionByName(crowded)
    return report.join(F.broadcast(totals), "category_name").select(
        "category_name", "total_annotations", "flag_type", "rank", *BOX_KEY, "reason")


def frame_image_paths(image_files: DataFrame) -> DataFrame:
    """(split, name, path) of files stored as ``.../frames/images/{split}/{name}``; smallest path wins."""
    pat = r"/frames/images/([^/]+)/([^/]+)$"
    found = image_files.select(
        "path", F.regexp_extract("path", pat, 1).alias("split"), F.regexp_extract("path", pat, 2).alias("name"))
    return found.where(F.col("name") != "").groupBy("split", "name").agg(F.min("path").alias("path"))


def edge_case_manifest(report: DataFrame, boxes: DataFrame, frames: DataFrame, image_files: DataFrame) -> DataFrame:
    """One render entry per flagged frame: file path, integer box corners, captions, output name."""
    geo = boxes.select(*BOX_KEY, "bbox_x", "bbox_y", "bbox_w", "bbox_h")
    flags = report.join(geo, BOX_KEY).select(
        "split", "frame_pos",
        F.struct(F.col("flag_type").alias("_f"), F.col("category_name").alias("_c"), F.col("rank").alias("_r"),
                 F.col("label_pos").alias("_l"),
                 F.col("category_name"),
                 F.col("bbox_x").cast("int").alias("x1"), F.col("bbox_y").cast("int").alias("y1"),
                 (F.col("bbox_x") + F.col("bbox_w")).cast("int").alias("x2"),
                 (F.col("bbox_y") + F.col("bbox_h")).cast("int").alias("y2"),
                 F.col("reason"), F.col("flag_type")).alias("b"))
    grouped = flags.groupBy("split", "frame_pos").agg(F.sort_array(F.collect_list("b")).alias("_b"))
    names = frames.select("split", "frame_pos", "name")
    paths = frame_image_paths(image_files)
    out = grouped.join(names, ["split", "frame_pos"]).join(paths, ["split", "name"], "left")
    first = F.col("_b")[0]
    return out.select(
        "split", "frame_pos", "name", "path",
        F.transform("_b", lambda b: F.struct(b["category_name"].alias("category_name"), b["x1"].alias("x1"),
                                             b["y1"].alias("y1"), b["x2"].alias("x2"), b["y2"].alias("y2"),
                                             b["reason"].alias("reason"))).alias("boxes"),
        F.concat_ws("_", first["category_name"], first["flag_type"], F.col("name")).alias("output_name"))


def flagged_images_per_class(manifest: DataFrame) -> DataFrame:
    """Number of flagged frames per class, for the dashboard's gallery counts."""
    per = manifest.select("split", "frame_pos", F.explode(F.array_distinct(
        F.transform("boxes", lambda b: b["category_name"]))).alias("category_name"))
    return per.groupBy("category_name").agg(F.count(F.lit(1)).alias("n_images"))
