"""Merged results, label errors and calibrated scores, against plain single-process versions."""

import json
import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from boxlake.operators import agreement
from boxlake.operators.calibration import calibrate
from boxlake.plans import evaluation, scoring
from boxlake.sources.tables import read_table
from tests.test_dataset_jobs import overlap


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(data_root, request):
    folder = os.path.join(data_root, request.param)
    return folder if os.path.isdir(folder) else pytest.skip("no such tables")


@pytest.fixture(scope="module")
def accepted(spark, root):
    return [(-r["score"], r["model"], r["pred_pos"], r["image_id"], r["pred_category"], (r["px"], r["py"], r["pw"], r["ph"]))
            for r in evaluation._preds(spark, root, positive=True).collect()]


def test_merged_results(spark, root, accepted):
    out, kept = tempfile.mkdtemp(prefix="merged-"), defaultdict(list)
    for p in sorted(accepted):
        own = kept[p[3:5]]
        if all(overlap(p[5], q[5]) < 0.5 for q in own):
            own.append(p)
    want = {p[1:3]: (p[3], p[4], list(p[5]), -p[0]) for own in kept.values() for p in own}
    rows = evaluation.merge_model_results(spark, root, out).collect()
    assert {(r["model"], r["pred_pos"]): (r["image_id"], r["category_id"], r["bbox"], r["score"]) for r in rows} == want
    assert len(rows) == len(want)
    with open(f"{out}/ensemble.json") as file:
        assert len(json.load(file)) == len(rows)
    report = spark.read.json(f"{out}/report").collect()
    models = {r[0] for r in read_table(spark, root, "predictions").select("model").distinct().collect()}
    assert len(report) == 12 * (len(models) + 1)


def test_merging_a_chain_of_boxes(spark, monkeypatch):
    """Every box overlaps the next one: the work doesn't grow with the chain, and small blocks change nothing."""
    stored, store = [], agreement._stored
    monkeypatch.setattr(agreement, "_stored", lambda df: stored.append(1) or store(df))
    draw = np.random.default_rng(2)
    rows = [(1, 2, 10.0 * i, 0.0, 40.0, 40.0, 1 - i / 100, "m", i) for i in range(30)]
    rows += [(1, 3, *(float(v) for v in draw.integers(1, 30, 4)), float(draw.integers(0, 9)) / 9, "m", 30 + i) for i in range(60)]
    rows += [(1, None, 0.0, 0.0, 9.0, 9.0 + i, 0.5, "m", 90 + i) for i in range(2)]
    preds = spark.createDataFrame(rows, "image_id long, pred_category int, px double, py double, pw double, ph double, "
                                        "score double, model string, pred_pos long")
    want = []
    for r in sorted(rows, key=lambda r: (-r[6], r[8])):
        if all(r[1] is None or r[1] != q[1] or overlap(r[2:6], q[2:6]) < 0.5 for q in want):
            want.append(r)
    positions = sorted(r[8] for r in want)
    assert sorted(r["pred_pos"] for r in agreement.merge_results(preds).collect()) == positions
    assert len(stored) <= 3
    assert sorted(r["pred_pos"] for r in agreement.merge_results(preds, block=16).collect()) == positions


def test_label_errors(spark, root, accepted):
    preds, gt = defaultdict(list), defaultdict(list)
    for p in accepted:
        if -p[0] >= 0.25:
            preds[p[3]].append(p)
    for r in evaluation._gt(spark, root).collect():
        gt[r["image_id"]].append((r["gt_pos"], r["gt_category"], r["iscrowd"], (r["gx"], r["gy"], r["gw"], r["gh"])))
    models = {r[0] for r in read_table(spark, root, "predictions").select("model").distinct().collect()}
    want = {}
    for image, own in preds.items():
        for _, model, pos, _, category, box in own:
            seen = {q[1] for q in own if q[4] == category and overlap(box, q[5]) >= 0.5}
            inside = [g for g in gt[image] if g[2] and g[1] == category and np.prod([
                max(0, min(box[i] + box[i + 2], g[3][i] + g[3][i + 2]) - max(box[i], g[3][i])) for i in (0, 1)]) >= box[2] * box[3] / 2]
            if seen | {model} != models or len(models) == 1 or inside:
                continue
            near = sorted((-overlap(box, g[3]), g[0], g[1]) for g in gt[image] if not g[2])
            iou = -near[0][0] if near else 0
            if iou < 0.5 or all(g[2] != category for g in near if g[0] <= -0.5):
                error = "no_label" if iou < 0.1 else "loose_box" if iou < 0.5 else "wrong_class"
                want[model, pos] = (error, None if iou < 0.1 else near[0][1], pytest.approx(iou))
    rows = evaluation.find_label_errors(spark, root).collect()
    assert {(r["model"], r["pred_pos"]): (r["error"], r["gt_pos"], r["iou"]) for r in rows} == want
    assert len(rows) == len(want)


def test_calibrated_scores(spark, root):
    out = tempfile.mkdtemp(prefix="calibrated-")
    rows = defaultdict(list)
    for r in scoring.calibrate_scores(spark, root, out).collect():
        rows[r["model"]].append(r)
    report = {r["model"]: r for r in spark.read.json(f"{out}/report").collect()}
    usable = scoring._preds(spark, root).groupBy("model").count().collect()
    for model, n in usable:
        with open(f"{out}/{model}.json") as file:
            assert len(json.load(file)) == n
        own = sorted(rows[model], key=lambda r: r["score"])
        found = [r["probability"] for r in own]
        assert found == sorted(found) and 0 <= found[0] and found[-1] <= 1
        blocks = defaultdict(lambda: np.zeros(2))
        for r in own:
            blocks[r["probability"]] += (r["n_tp"], r["n"])
        assert all(p == hits / total for p, (hits, total) in blocks.items())
        assert report[model]["after"] <= report[model]["before"]


def test_calibration_is_the_best_rising_function(spark):
    """Many short ranges of scores, pooled apart and then together, against the min-max formula for the whole."""
    draw = np.random.default_rng(4)
    scores, hits = draw.integers(0, 60, 400) / 60, draw.random(400)
    data = [("a", float(s), int(h < 0.3 + s / 3)) for s, h in zip(scores, hits)] + [("a", 2.0, None), ("a", -1.0, None), ("b", 0.5, 0)]
    rows = {(r["model"], r["score"]): r for r in calibrate(spark.createDataFrame(data, "model string, score double, hit int")).collect()}
    levels = sorted({s for m, s, h in data if m == "a" and h is not None})
    n = np.array([sum(m == "a" and s == v and h is not None for m, s, h in data) for v in levels])
    tp = np.array([sum(h or 0 for m, s, h in data if m == "a" and s == v) for v in levels])
    for i, v in enumerate(levels):
        best = max(min(tp[a:b + 1].sum() / n[a:b + 1].sum() for b in range(i, len(levels))) for a in range(i + 1))
        assert rows["a", v]["probability"] == pytest.approx(best)
    assert rows["b", 0.5]["probability"] == 0 and rows["a", 2.0]["n"] == 0 and len(rows) == len(levels) + 3
