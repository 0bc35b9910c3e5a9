"""COCO evaluation and greedy matching checked against brute-force single-process versions."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxlake.operators import coco
from boxlake.operators import diagnostics as D
from boxlake.operators import matching as M
from boxlake.sources.tables import ANNOTATIONS, IMAGES, PREDICTIONS, read_table
from tests import coco_bruteforce as B


def made_up_tables(spark, seed=7, n_images=24, hot_image=0, hot_preds=300):
    """Made-up valid-split images, GT and predictions with deliberately awkward rows.

    Scores are rounded to two places so they tie often; some GT are crowds or
    have no stored area; one image holds many predictions; some predictions
    copy a GT box exactly, so matches are plentiful; one class has GT only.
    """
    rng = np.random.default_rng(seed)
    images = [(i, f"img{i}.jpg", 1280, 720, "valid", None) for i in range(n_images)]
    ann, preds = [], []
    gt_pos = 0
    for i in range(n_images):
        for _ in range(int(rng.integers(0, 7))):
            cat = int(rng.integers(1, 4))
            w, h = float(rng.uniform(5, 200)), float(rng.uniform(5, 150))
            box = [float(rng.uniform(0, 1000)), float(rng.uniform(0, 600)), w, h]
            area = None if rng.random() < 0.1 else w * h
            crowd = 1 if rng.random() < 0.05 else 0
            ann.append((gt_pos + 1, i, cat, box, area, crowd, [], "valid", gt_pos))
            gt_pos += 1
    ann.append((gt_pos + 1, 1, 4, [10.0, 10.0, 50.0, 50.0], 2500.0, 0, [], "valid", gt_pos))
    pred_pos = {"m1": 0, "m2": 0}
    gts_by_img = {}
    for a in ann:
        gts_by_img.setdefault(a[1], []).append(a)
    for model in ("m1", "m2"):
        for i in range(n_images):
            n = hot_preds if i == hot_image else int(rng.integers(0, 12))
            for _ in range(n):
                if gts_by_img.get(i) and rng.random() < 0.5:
                    g = gts_by_img[i][int(rng.integers(len(gts_by_img[i])))]
                    jit = rng.normal(0, 4, 4) if rng.random() < 0.7 else np.zeros(4)
                    box = [g[3][0] + jit[0], g[3][1] + jit[1], max(g[3][2] + jit[2], 1.0), max(g[3][3] + jit[3], 1.0)]
                    cat = g[2] if rng.random() < 0.8 else int(rng.integers(1, 4))
                else:
                    box = [float(rng.uniform(0, 1000)), float(rng.uniform(0, 600)),
                           float(rng.uniform(2, 300)), float(rng.uniform(2, 200))]
                    cat = int(rng.integers(1, 4))
                score = round(float(rng.uniform(0.0, 1.0)), 2)
                preds.append((i, cat, [float(v) for v in box], score, model, pred_pos[model]))
                pred_pos[model] += 1
    return (spark.createDataFrame(images, IMAGES), spark.createDataFrame(ann, ANNOTATIONS),
            spark.createDataFrame(preds, PREDICTIONS))


def as_rows(gt_df, pred_df):
    gt = [dict(image_id=r.image_id, category_id=r.gt_category, bbox=[r.gx, r.gy, r.gw, r.gh], area=r.gt_area,
               iscrowd=r.iscrowd, gt_pos=r.gt_pos) for r in gt_df.collect()]
    dt = [dict(model=r.model, image_id=r.image_id, category_id=r.pred_category, bbox=[r.px, r.py, r.pw, r.ph],
               score=r.score, pred_pos=r.pred_pos) for r in pred_df.collect()]
    return gt, dt


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def check_summary(spark, gt, preds):
    acc, _ = coco.evaluate(gt, preds)
    got = {(r.model, r.metric): r.value for r in coco.summary_metrics(coco.per_class_metrics(acc, ["model"]),
                                                                      ["model"]).collect()}
    gt_rows, dt_rows = as_rows(gt, preds)
    for model in sorted({d["model"] for d in dt_rows}):
        want = B.summarize(B.evaluate(gt_rows, [d for d in dt_rows if d["model"] == model]))
        for metric, value in want.items():
            assert close(got[(model, metric)], value), (model, metric, got[(model, metric)], value)
    return acc, gt_rows, dt_rows


def test_coco_metrics_match_bruteforce_on_made_up_tables(spark):
    images, ann, preds = made_up_tables(spark)
    gt = M.gt_boxes(ann, images)
    p = M.pred_boxes(preds, images, positive=True)
    acc, gt_rows, dt_rows = check_summary(spark, gt, p)
    want = B.evaluate(gt_rows, [d for d in dt_rows if d["model"] == "m1"])
    rows = acc.where((F.col("model") == "m1") & F.col("precision").isNotNull()).collect()
    got = {}
    for r in rows:
        got.setdefault((r.category_id, r.iou_index, r.area_range, r.max_dets), {})[r.point] = (r.precision,
                                                                                               r.recall_final)
    assert set(got) == set(want)
    for key, (q, rec) in want.items():
        for i in range(101):
            assert close(got[key][i][0], float(q[i])), (key, i)
            assert close(got[key][i][1], float(rec)), key


def test_precision_never_rises_along_recall(spark):
    images, ann, preds = made_up_tables(spark, seed=3)
    acc, _ = coco.evaluate(M.gt_boxes(ann, images), M.pred_boxes(preds, images, positive=True))
    pdf = acc.where(F.col("precision").isNotNull()).toPandas().sort_values(
        ["model", "category_id", "iou_index", "area_range", "max_dets", "point"])
    rises = pdf.groupby(["model", "category_id", "iou_index", "area_range", "max_dets"])["precision"].apply(
        lambda s: bool((np.diff(s.to_numpy()) > 1e-15).any()))
    assert not rises.any()


def test_greedy_matching_matches_bruteforce(spark):
    images, ann, preds = made_up_tables(spark, seed=11)
    gt = M.gt_boxes(ann, images)
    p = M.pred_boxes(preds, images)
    gt_rows, dt_rows = as_rows(gt, p)
    for order in ("score", "file"):
        for classwise in (False, True):
            got = sorted((r.model, r.pred_pos, r.gt_pos) for r in
                         M.greedy_match(gt, p, 0.5, order, classwise, hot_rows=50).collect())
            want = sorted((m, pp, g) for m, pp, g, _ in B.greedy(gt_rows, dt_rows, 0.5, order, classwise))
            assert got == want, (order, classwise)


def test_greedy_outcomes_laws(spark):
    images, ann, preds = made_up_tables(spark, seed=5)
    gt, p = M.gt_boxes(ann, images), M.pred_boxes(preds, images)
    out = M.greedy_outcomes(gt, p).toPandas()
    n_gt = gt.count()
    for model, part in out.groupby("model"):
        matched = part[part.outcome == "match"]
        assert matched.gt_pos.is_unique
        assert len(matched) + (part.outcome == "missed").sum() == n_gt
        assert len(matched) + (part.outcome == "unmatched").sum() == p.where(F.col("model") == model).count()


def test_f1_sweep_equals_rematching_at_each_threshold(spark):
    images, ann, preds = made_up_tables(spark, seed=9)
    gt, p = M.gt_boxes(ann, images), M.pred_boxes(preds, images)
    sweep = {(r.model, r.i): r for r in D.f1_sweep(gt, p).collect()}
    gt_rows, dt_rows = as_rows(gt, p)
    for i in (0, 5, 17):
        t = 0.05 + i * 0.05
        kept = [d for d in dt_rows if d["score"] >= t]
        for model in ("m1", "m2"):
            tp = sum(1 for m, *_ in B.greedy(gt_rows, kept) if m == model)
            assert sweep[(model, i)].tp == tp
            assert sweep[(model, i)].tp + sweep[(model, i)].fn == len(gt_rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_coco_metrics_match_bruteforce_on_tables(spark, data_root, sf):
    root = os.path.join(data_root, sf)
    images = read_table(spark, root, "images")
    gt = M.gt_boxes(read_table(spark, root, "annotations"), images)
    p = M.pred_boxes(read_table(spark, root, "predictions"), images, positive=True)
    check_summary(spark, gt, p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_confusion_and_image_errors_match_bruteforce(spark, data_root, folder):
    from boxlake.plans import evaluation

    root = os.path.join(data_root, folder)
    images = read_table(spark, root, "images")
    cats = {r.id: r.name for r in read_table(spark, root, "categories").collect()}
    gt = M.gt_boxes(read_table(spark, root, "annotations"), images)
    p = M.pred_boxes(read_table(spark, root, "predictions"), images)
    gt_rows, dt_rows = as_rows(gt, p)
    gt_in = [g for g in gt_rows if g["category_id"] in cats]
    dt_in = [d for d in dt_rows if d["category_id"] in cats]
    matches = B.greedy(gt_in, dt_in, 0.5, "file")
    want = {}
    gcat = {g["gt_pos"]: g["category_id"] for g in gt_in}
    pcat = {(d["model"], d["pred_pos"]): d["category_id"] for d in dt_in}
    models = sorted({d["model"] for d in dt_rows})
    for m, pp, gp, _ in matches:
        k = (m, cats[pcat[(m, pp)]], cats[gcat[gp]])
        want[k] = want.get(k, 0) + 1
    for m in models:
        hit_p = {pp for mm, pp, _, _ in matches if mm == m}
        hit_g = {gp for mm, _, gp, _ in matches if mm == m}
        for d in dt_in:
            if d["model"] == m and d["pred_pos"] not in hit_p:
                k = (m, cats[d["category_id"]], "background")
                want[k] = want.get(k, 0) + 1
        for g in gt_in:
            if g["gt_pos"] not in hit_g:
                k = (m, "background", cats[g["category_id"]])
                want[k] = want.get(k, 0) + 1
    got = {(r.model, r.predicted, r.actual): r.n for r in evaluation.confusion_matrix(spark, root).collect()}
    assert {k: v for k, v in got.items() if v} == want
    assert len(got) == len(models) * (len(cats) + 1) ** 2

    kept = [d for d in dt_rows if d["score"] >= 0.25]
    tp = {}
    for m, pp, gp, _ in B.greedy(gt_rows, kept):
        img = next(d["image_id"] for d in kept if d["model"] == m and d["pred_pos"] == pp)
        tp[(m, img)] = tp.get((m, img), 0) + 1
    for r in evaluation.image_error_counts(spark, root).collect():
        n_gt = sum(1 for g in gt_rows if g["image_id"] == r.image_id)
        n_pred = sum(1 for d in kept if d["model"] == r.model and d["image_id"] == r.image_id)
        assert (r.n_gt, r.n_pred, r.tp) == (n_gt, n_pred, tp.get((r.model, r.image_id), 0))
        assert r.tp + r.fn == r.n_gt and r.tp + r.fp == r.n_pred


def test_slice_metrics_match_bruteforce(spark, data_root):
    from boxlake.plans import evaluation

    root = os.path.join(data_root, "sf0.01")
    images = read_table(spark, root, "images")
    gt = M.gt_boxes(read_table(spark, root, "annotations"), images)
    p = M.pred_boxes(read_table(spark, root, "predictions"), images, positive=True)
    gt_rows, dt_rows = as_rows(gt, p)
    slices = evaluation.image_slices(spark, root).toPandas()
    got = {(r.model, r.attribute, r.value): r for r in evaluation.metrics_by_slice(spark, root).collect()}
    assert set(got) == {(m, a, v) for m in {d["model"] for d in dt_rows}
                        for a, v in slices[["attribute", "value"]].drop_duplicates().itertuples(index=False)}
    for (attr, value), part in slices.groupby(["attribute", "value"]):
        ids = set(part["image_id"])
        for model in sorted({d["model"] for d in dt_rows}):
            want = B.summarize(B.evaluate([g for g in gt_rows if g["image_id"] in ids],
                                          [d for d in dt_rows if d["model"] == model and d["image_id"] in ids]))
            r = got[(model, attr, value)]
            assert close(r.ap, want["ap"]) and close(r.ap50, want["ap50"]), (model, attr, value)
            assert r.n_images == len(ids)


def test_training_subset_laws(spark, data_root):
    from boxlake.plans import preparation

    root = os.path.join(data_root, "sf0.01")
    images = read_table(spark, root, "images").toPandas()
    ann = read_table(spark, root, "annotations").toPandas()
    sub = preparation.create_training_subset(spark, root).toPandas()
    train_ids = set(images[images.split == "train"].id)
    tr = ann[(ann.split == "train") & ann.image_id.isin(train_ids)]
    drawn = set(sub[sub.split == "train"].id)
    quotas = 0
    for cat, part in tr.groupby("category_id"):
        pool = set(part.image_id)
        quota = max(1, int(len(pool) * 0.1))
        quotas += quota
        assert len(pool & drawn) >= quota
    assert drawn <= set(tr.image_id)
    assert len(drawn) <= quotas
    others = images[images.split != "train"]
    assert len(sub[sub.split != "train"]) == len(others)
    again = preparation.create_training_subset(spark, root).toPandas()
    assert sorted(map(tuple, sub[["split", "id"]].values)) == sorted(map(tuple, again[["split", "id"]].values))
    drift = preparation.subset_drift(spark, root).toPandas()
    assert drift.share_subset.sum() <= 100 + 1e-9
    pooled = set(tr.category_id)
    assert (drift[drift.category_id.isin(pooled)].share_subset > 0).all()
