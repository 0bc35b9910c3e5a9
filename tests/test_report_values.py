"""Reports derived from other results agree with these, value by value."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boxlake.operators import coco
from boxlake.plans import evaluation, preparation, scoring


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def class_ap(spark, root):
    return {(r["model"], r["category_id"]): r for r in evaluation.per_class_ap(spark, root).collect()}


def test_best_threshold_is_the_first_of_highest_f1(spark, root):
    sweep = defaultdict(list)
    for r in evaluation.f1_sweep(spark, root).collect():
        sweep[r["model"]].append((-r["f1"], r["threshold"], r["precision"], r["recall"]))
    rows = evaluation.best_threshold(spark, root).collect()
    assert {r["model"]: (-r["f1"], r["threshold"], r["precision"], r["recall"]) for r in rows} == {
        model: min(values) for model, values in sweep.items()}


def test_hard_images_miss_many_objects(spark, root):
    errors = evaluation.image_error_counts(spark, root).collect()
    least = sorted(r["fn"] for r in errors)[-5]
    want = {(r["model"], r["image_id"]): (r["fn"], r["n_gt"], r["fn"] / r["n_gt"]) for r in errors if r["fn"] >= least}
    rows = evaluation.hard_images(spark, root, least).collect()
    assert {(r["model"], r["image_id"]): (r["fn"], r["n_gt"], r["miss_rate"]) for r in rows} == want


def test_curves_average_to_ap(spark, root, class_ap):
    curves = defaultdict(list)
    for r in evaluation.pr_curves(spark, root).orderBy("i").collect():
        curves[r["model"], r["category_id"]].append(r["precision"])
        assert r["ap50"] == pytest.approx(class_ap[r["model"], r["category_id"]]["ap50"])
    for key, values in curves.items():
        assert len(values) == 101 and values == sorted(values, reverse=True)
        assert sum(values) / 101 == pytest.approx(class_ap[key]["ap50"])
    assert set(curves) == {k for k, r in class_ap.items() if r["ap50"] is not None}


def test_worst_classes_come_from_the_failure_table(spark, root, class_ap):
    failures = evaluation.failure_table(spark, root).collect()
    assert {(r["model"], r["category_id"]): r["ap50"] for r in failures} == pytest.approx(
        {k: r["ap50"] for k, r in class_ap.items()})
    sizes = {r["category_id"]: r["pct_small"] for r in evaluation.size_distribution(spark, root).collect()}
    own = defaultdict(list)
    for r in failures:
        assert r["pct_small"] == sizes.get(r["category_id"])
        if r["ap50"] is not None:
            own[r["model"]].append((r["ap50"], r["category_id"], r["n_gt"], r["n_gt"] < 100, (r["pct_small"] or 0) > 50))
    worst = defaultdict(list)
    for r in evaluation.worst_classes(spark, root).orderBy("rank").collect():
        worst[r["model"]].append((r["category_id"], r["n_gt"], r["few_samples"], r["mostly_small"]))
    assert worst == {model: [v[1:] for v in sorted(values)[:3]] for model, values in own.items()}


def test_comparison_subtracts_the_metrics(spark, root):
    metrics = {(r["model"], r["metric"]): r["value"] for r in evaluation.evaluate_detector(spark, root).collect()}
    rows = evaluation.model_comparison(spark, root).collect()
    assert len(rows) == 12
    for r in rows:
        a, b = metrics["transformer_m640", r["metric"]], metrics["one_stage_n640", r["metric"]]
        assert (r["value_a"], r["value_b"], r["difference"]) == pytest.approx((a, b, b - a))
        assert r["better"] == ("tie" if a == b else "one_stage_n640" if b > a else "transformer_m640")
    found = {(r["model"], r["size"]): (r["map"], r["ar"]) for r in evaluation.metrics_by_size(spark, root).collect()}
    for (model, size), values in found.items():
        assert values == pytest.approx((metrics[model, f"ap_{size}"], metrics[model, f"ar_{size}"]))


def test_matches_are_as_many_as_recall_says(spark, root):
    hits = {(r["model"], r["category_id"]): r["n"] for r in scoring.coco_matches(spark, root).where(
        "iou_index = 0 and area_range = 'all' and outcome = 'tp'").groupBy("model", "category_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    objects = {r["category_id"]: r["npig"] for r in coco.gt_counts(evaluation._gt(spark, root)).where("area_index = 0").collect()}
    rows = evaluation.precision_accumulation(spark, root).where(
        "iou_index = 0 and area_range = 'all' and max_dets = 100 and i = 0 and recall_final is not null").collect()
    assert rows and all(r["recall_final"] == pytest.approx(
        hits.get((r["model"], r["category_id"]), 0) / objects[r["category_id"]]) for r in rows)


def test_slices_equal_evaluating_their_images_alone(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = evaluation.per_class_ap_by_slice(spark, root).collect()
    value = max(r["timeofday"] for r in rows)
    images = preparation.attach_scene_attributes(spark, root).where(F.col("timeofday") == value).select(F.col("id").alias("image_id"))
    acc, groups = coco.evaluate(evaluation._gt(spark, root).join(images, "image_id", "left_semi"),
                                evaluation._preds(spark, root, positive=True).join(images, "image_id", "left_semi"),
                                areas=[0], caps=[100], levels=[0])
    want = {(r["model"], r["category_id"]): r["ap50"] for r in coco.per_class_metrics(acc, groups).collect()
            if r["ap50"] is not None}
    assert {(r["model"], r["category_id"]): r["ap50"] for r in rows if r["timeofday"] == value} == pytest.approx(want)
