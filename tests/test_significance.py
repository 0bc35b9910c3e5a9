"""The bootstrap of AP differences, against resampling the images one by one."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxlake.operators import coco, significance
from boxlake.plans import evaluation
from boxlake.sources.tables import read_table


def plain_ap(rows, objects, weights):
    """AP of one class at one level with a weight per image; ``rows``: (score, image, hit, counted), best first."""
    found, made, points = 0, 0, []
    total = sum(weights[i] * n for i, n in objects.items())
    for _, image, hit, counted in rows:
        if weights[image]:
            found, made = found + weights[image] * hit, made + weights[image] * counted
            points.append((found / total if total else 0, found / max(made, 1)))
    if not total:
        return None
    recall, precision = np.array(points).reshape(-1, 2).T
    precision = np.maximum.accumulate(precision[::-1])[::-1]
    at = np.searchsorted(recall, np.arange(101) * 0.01 - 1e-12)
    return sum(precision[at[at < len(precision)]]) / 101


def test_interval_equals_resampling_images(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    found = {r["metric"]: r for r in evaluation.model_gap_significance(spark, root).collect()}
    assert set(found) == {"ap", "ap50"}
    gt, preds = evaluation._gt(spark, root), evaluation._preds(spark, root, positive=True)
    images = [r["id"] for r in read_table(spark, root, "images").where("split = 'valid'").collect()]
    rows, objects = {}, {}
    for d in coco.match_detections(gt, preds).collect():
        hit, ignored = d["tp_bits"] & 1, d["ig_bits"] & 1
        rows.setdefault((d["model"], d["category_id"]), []).append((-d["score"], d["image_id"], hit, hit or not ignored))
    for g in gt.where("iscrowd = 0 and gt_area between 0 and 1e10").collect():
        own = objects.setdefault(g["gt_category"], {})
        own[g["image_id"]] = own.get(g["image_id"], 0) + 1
    rows = {k: sorted(v) for k, v in rows.items()}

    def gap(weights):
        means = []
        for model in ("one_stage_n640", "transformer_m640"):
            values = [plain_ap(rows.get((model, c), []), own, weights) for c, own in objects.items()]
            means.append(np.mean([v for v in values if v is not None]))
        return means[0] - means[1]

    r = found["ap50"]
    assert gap(dict.fromkeys(images, 1)) == pytest.approx(r["difference"], abs=2e-3)
    draw = np.random.default_rng(3)
    gaps = [gap(dict(zip(images, draw.multinomial(len(images), np.full(len(images), 1 / len(images))).tolist(), strict=True)))
            for _ in range(1500)]
    low, high = np.quantile(gaps, [0.025, 0.975])
    assert abs(r["low"] - low) < 0.1 * (high - low) and abs(r["high"] - high) < 0.1 * (high - low)
    assert r["significant"] == (r["low"] > 0 or r["high"] < 0)


def test_equal_models_do_not_differ(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    gt = evaluation._gt(spark, root)
    one = evaluation._preds(spark, root, positive=True).where("model = 'transformer_m640'")
    preds = one.withColumn("model", F.lit("a")).unionByName(one.withColumn("model", F.lit("b")))
    models = spark.createDataFrame([("a",), ("b",), ("idle",)], "model string")
    acc, groups = coco.evaluate(gt, preds, models=models, areas=[0], caps=[100])
    summary = coco.summary_metrics(coco.per_class_metrics(acc, groups), groups)
    rows = significance.model_gaps(coco.match_detections(gt, preds), gt, evaluation._valid_ids(spark, root), models, summary,
                                   resamples=1000).collect()
    assert len(rows) == 6
    assert [tuple(r[3:]) for r in rows if (r["model_a"], r["model_b"]) == ("a", "b")] == [(0, 0, 0, False)] * 2
    assert all(r["significant"] for r in rows if r["model_b"] == "idle")  # a model without predictions has an AP of 0
