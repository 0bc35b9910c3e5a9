"""Is one model better than another, or do the images just suit it? A bootstrap of COCO average precision.

Detections are matched once. Resampling images then only changes how much each
image weighs, so AP is computed for all resamples at once from counts: images are
dealt at random to at most ``BLOCKS`` blocks of equal size, which are resampled as
wholes, and scores to at most ``CUTS`` ranges. Spark counts detections per model,
class, score range and block. These tables are small however many images there
are, and a task turns each class's table into its AP in every resample. With up
to ``BLOCKS`` images each image is a block of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlake.functions.ordering import row_numbers
from boxlake.operators.coco import N_IOU
from boxlake.session import ship_package

BLOCKS = 1_000
CUTS = 1_000
RESAMPLES = 2_000
METRICS = ["ap", "ap50"]


def image_blocks(images: DataFrame, seed: int, blocks: int = BLOCKS) -> DataFrame:
    """``image_id, block``: every image's block, drawn at random; blocks differ by one image at most."""
    keyed = images.select("image_id").distinct().withColumn("draw", F.xxhash64(F.lit(seed), "image_id"))
    return row_numbers(keyed, [], ["draw", "image_id"]).select("image_id", ((F.col("row") - 1) % blocks).cast("int").alias("block"))


def score_cuts(dets: DataFrame, cuts: int = CUTS) -> np.ndarray:
    """Scores between which about equally many matched detections lie, in order."""
    shares = [i / cuts for i in range(cuts + 1)]
    found = dets.where("tp_bits != 0").agg(F.percentile_approx("score", shares, 10 * cuts)).first()[0]
    return np.unique(np.array(found or [], float))


def block_counts(dets: DataFrame, blocks: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Detections over all areas per model, class, score range (the highest first) and block.

    ``found[i]`` counts true positives at IoU level i, ``made[i]`` these and false positives.
    """
    @F.pandas_udf("int")
    def score_range(score: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, score, "right"))

    counted = (F.col("parea") >= 0) & (F.col("parea") <= 1e10)
    hit = [F.getbit("tp_bits", F.lit(i)) == 1 for i in range(N_IOU)]
    ignored = [F.getbit("ig_bits", F.lit(i)) == 1 for i in range(N_IOU)]
    return (dets.withColumn("range", score_range("score")).join(blocks, "image_id")
            .groupBy("model", "category_id", "range", "block").agg(
                F.array(*[F.count_if(h) for h in hit]).alias("found"),
                F.array(*[F.count_if(h | (counted & ~i)) for h, i in zip(hit, ignored, strict=True)]).alias("made")))


def average_precision(found: np.ndarray, made: np.ndarray, objects: np.ndarray) -> np.ndarray:
    """101-point AP of each column; rows are score ranges from the highest, ``objects`` the GT of each column.

    NaN where a column has no object.
    """
    found, made = np.cumsum(found, axis=0), np.cumsum(made, axis=0)
    precision = np.divide(found, made, out=np.zeros(found.shape), where=made > 0)
    precision = np.maximum.accumulate(precision[::-1], axis=0)[::-1]
    recall = np.divide(found, objects, out=np.zeros(found.shape), where=objects > 0)
    reached = np.where(made > 0, np.floor(recall * 100 + 1e-9) + 1, 0)
    points = np.diff(reached, axis=0, prepend=0)
    return np.where(objects > 0, (precision * points).sum(0) / 101, np.nan)


def resampled_ap(counts: DataFrame, objects: DataFrame, blocks: int, seed: int, resamples: int = RESAMPLES) -> DataFrame:
    """``model, category_id, ap, ap50``: each class's AP as arrays, first for the images as they are, then per resample."""
    def run(key, own, gt):
        if gt.empty:
            return pd.DataFrame({"model": [], "category_id": [], "ap": [], "ap50": []}, dtype=object)
        draw = np.random.default_rng(seed)
        weights = np.vstack([np.ones(blocks), draw.multinomial(blocks, np.full(blocks, 1 / blocks), resamples)]).T
        present = np.zeros(blocks)
        np.add.at(present, gt["block"].to_numpy(), gt["n"].to_numpy())
        total = present @ weights
        rows, at = np.unique(own["range"].to_numpy(), return_inverse=True)

        def weighted(column: str, level: int) -> np.ndarray:
            table = np.zeros((len(rows), blocks))
            if len(own):
                table[at, own["block"].to_numpy()] = np.stack(own[column].to_numpy())[:, level]
            return table @ weights

        levels = [average_precision(weighted("found", i), weighted("made", i), total) for i in range(N_IOU)]
        return pd.DataFrame({"model": [gt["model"].iloc[0]], "category_id": [gt["category_id"].iloc[0]],
                             "ap": [np.mean(levels, axis=0)], "ap50": [levels[0]]})

    ship_package(counts.sparkSession)
    keys = ["model", "category_id"]
    return counts.groupBy(*keys).cogroup(objects.groupBy(*keys)).applyInPandas(
        run, "model string, category_id int, ap array<double>, ap50 array<double>")


def model_gaps(dets: DataFrame, gt: DataFrame, images: DataFrame, models: DataFrame, summary: DataFrame, seed: int = 42,
               resamples: int = RESAMPLES) -> DataFrame:
    """Difference of each pair of models in ``ap`` and ``ap50``, its 95% interval, and whether it is beyond chance.

    ``dets`` come from COCO matching and ``summary`` holds the models' metrics.
    The interval is that of the resampled differences, moved by what the score
    ranges change in the difference itself. A difference that is undefined is null.
    """
    images = images.select("image_id").distinct()
    blocks = max(1, min(BLOCKS, images.count()))
    dealt = image_blocks(images, seed, blocks)
    objects = (gt.where((F.col("iscrowd") == 0) & F.col("gt_area").between(0, 1e10)).join(dealt, "image_id")
               .groupBy(F.col("gt_category").cast("int").alias("category_id"), "block").agg(F.count(F.lit(1)).alias("n"))
               .crossJoin(F.broadcast(models))).toDF("category_id", "block", "n", "model")
    counts = block_counts(dets, dealt, score_cuts(dets))
    classes = resampled_ap(counts, objects, blocks, seed, resamples).toPandas()  # one row per model and class
    exact = {(r["model"], r["metric"]): r["value"] for r in summary.where(F.col("metric").isin(METRICS)).collect()}
    names = sorted(r["model"] for r in models.collect() if r["model"] is not None)
    rows = []
    for a, b in combinations(names, 2):
        for metric in METRICS:
            values = []
            for model in (a, b):
                own = classes.loc[classes["model"] == model, metric]
                table = np.stack(own.to_numpy()).astype(float) if len(own) else np.full((1, resamples + 1), np.nan)
                there = ~np.isnan(table)
                values.append(np.divide(np.where(there, table, 0).sum(0), there.sum(0), out=np.full(table.shape[1], np.nan),
                                        where=there.any(0)))
            gap = values[0] - values[1]
            one, other = exact.get((a, metric)), exact.get((b, metric))
            if one is None or other is None or np.isnan(gap[1:]).all():
                rows.append((a, b, metric, None, None, None, False))
                continue
            difference = round(one - other, 12)  # sums taken in another order must not set equal models apart
            low, high = (float(x) for x in np.nanquantile(gap[1:], [0.025, 0.975]) - gap[0] + difference)
            rows.append((a, b, metric, difference, low, high, low > 0 or high < 0))
    return dets.sparkSession.createDataFrame(
        rows, "model_a string, model_b string, metric string, difference double, low double, high double, significant boolean")
