"""Outcome tags and the reports built on them, against matching each image by hand."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from boxlake.functions.grids import IOU_LEVELS
from boxlake.plans import evaluation, scoring
from boxlake.sources.tables import read_table
from tests.test_dataset_jobs import overlap


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def boxes(spark, root):
    """Ground truth per image, and predictions per model and image with the best first."""
    gt, preds = defaultdict(list), defaultdict(list)
    for r in evaluation._gt(spark, root).collect():
        gt[r["image_id"]].append((r["gt_pos"], r["gt_category"], (r["gx"], r["gy"], r["gw"], r["gh"])))
    for r in evaluation._preds(spark, root).collect():
        preds[r["model"], r["image_id"]].append((-r["score"], r["pred_pos"], r["pred_category"], (r["px"], r["py"], r["pw"], r["ph"])))
    return gt, {k: sorted(v) for k, v in preds.items()}


def plain_pairs(boxes, level, classwise):
    """{(model, pred_pos): gt_pos} and the same the other way round, of greedy matching."""
    gt, preds = boxes
    pairs = {}
    for (model, image), own in preds.items():
        free = sorted(gt[image])
        for _, pos, category, box in own:
            fits = [(-overlap(box, g[2]), g[0], g) for g in free if not classwise or g[1] == category]
            if fits and -min(fits)[0] >= level:
                pairs[model, pos] = min(fits)[1]
                free.remove(min(fits)[2])
    return pairs, {(model, g): pos for (model, pos), g in pairs.items()}


@pytest.fixture(scope="module")
def tags(boxes):
    """(model, mode, kind, pos) -> (category, outcome, partner)."""
    gt, preds = boxes
    pred_class = {(m, p[1]): p[2] for (m, _), own in preds.items() for p in own}
    gt_class = {g[0]: g[1] for own in gt.values() for g in own}
    out = {}
    for mode in ("classwise", "cross_class"):
        pairs, back = plain_pairs(boxes, 0.5, mode == "classwise")
        for (model, pos), category in pred_class.items():
            partner = pairs.get((model, pos))
            out[model, mode, "pred", pos] = (category, "tp" if gt_class.get(partner) == category else "fp", partner)
        for model in {m for m, _ in pred_class}:
            for pos, category in gt_class.items():
                partner = back.get((model, pos))
                same = partner is not None and pred_class[model, partner] == category
                out[model, mode, "gt", pos] = (category, "tp" if same else "fn", partner)
    return out


def test_tags(spark, root, tags):
    rows = scoring.tag_outcomes(spark, root).collect()
    assert len(rows) == len(tags)
    assert {(r["model"], r["mode"], r["kind"], r["pos"]): (r["category_id"], r["outcome"], r["partner_pos"]) for r in rows} == tags


def test_confusion_and_report(spark, root, tags):
    names = {r["id"]: r["name"] for r in read_table(spark, root, "categories").collect()}

    def label(category):
        return names.get(category, str(category))

    want = Counter()
    for (model, mode, kind, _), (category, _, partner) in tags.items():
        if kind == "gt":
            want[model, mode, label(category), "(none)" if partner is None else
                 label(tags[model, mode, "pred", partner][0])] += 1
        elif partner is None:
            want[model, mode, "(none)", label(category)] += 1
    rows = scoring.outcome_confusion(spark, root).collect()
    assert {(r["model"], r["mode"], r["actual"], r["predicted"]): r["n"] for r in rows} == want
    report = {(r["model"], r["mode"], r["label"]): r for r in scoring.detection_report(spark, root).collect()}
    for model, mode in {k[:2] for k in tags}:
        own, supported = defaultdict(Counter), []
        for (m, o, kind, _), (category, outcome, _) in tags.items():
            if (m, o) == (model, mode) and (kind == "pred" or outcome == "fn"):
                own[category][outcome] += 1
        for category, n in own.items():
            r, found = report[model, mode, label(category)], n["tp"]
            precision, recall = found / max(1, found + n["fp"]), found / max(1, found + n["fn"])
            f1 = 2 * precision * recall / (precision + recall) if found else 0
            assert (r["precision"], r["recall"], r["f1"]) == pytest.approx((precision, recall, f1))
            assert r["support"] == found + n["fn"]
            supported += [(precision, r["support"])] if r["support"] else []
        total = sum(own.values(), Counter())
        assert report[model, mode, "micro avg"]["precision"] == pytest.approx(total["tp"] / (total["tp"] + total["fp"]))
        assert report[model, mode, "macro avg"]["precision"] == pytest.approx(np.mean([p for p, _ in supported]))
        assert report[model, mode, "weighted avg"]["precision"] == pytest.approx(
            sum(p * n for p, n in supported) / sum(n for _, n in supported))


def test_mean_ap_over_levels(spark, root, boxes):
    gt, preds = boxes
    found = {(r["model"], r["mode"]): r["map"] for r in scoring.outcome_map(spark, root).collect()}
    gt_class = {g[0]: g[1] for own in gt.values() for g in own}
    sizes, models = Counter(gt_class.values()), {m for m, _ in preds}
    ranked = {m: sorted(p for (model, _), own in preds.items() if model == m for p in own) for m in models}
    for mode in ("classwise", "cross_class"):
        values = defaultdict(list)
        for level in IOU_LEVELS:
            pairs, _ = plain_pairs(boxes, level, mode == "classwise")
            for model in models:
                for category, n in sizes.items():
                    hits = np.array([gt_class.get(pairs.get((model, p[1]))) == category for p in ranked[model] if p[2] == category])
                    precision = np.cumsum(hits) / np.arange(1, len(hits) + 1)
                    recall = np.cumsum(hits) / n
                    curve = [max(precision[recall >= i * 0.01], default=0) if hits.any() else 0 for i in range(101)]
                    values[model].append(np.mean(curve))
        for model in models:
            assert found[model, mode] == pytest.approx(np.mean(values[model]), abs=1e-9)
