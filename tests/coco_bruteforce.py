"""Straightforward single-process COCO box evaluation and greedy matching, used as test oracles.

These follow the published evaluation procedure step by step with plain
loops (per image and class: sort, match at each IoU level and area range;
per class: concatenate, sort, cumulate, interpolate), with no attempt at
speed, so the distributed implementation can be checked against them.
"""

from __future__ import annotations

import numpy as np

IOU_LEVELS = np.linspace(0.5, 0.95, 10)
RECALL_POINTS = np.linspace(0.0, 1.0, 101)
AREAS = {"all": (0.0, 1e10), "small": (0.0, 1024.0), "medium": (1024.0, 9216.0), "large": (9216.0, 1e10)}
CAPS = [1, 10, 100]


def box_iou(d, g, crowd):
    iw = min(d[0] + d[2], g[0] + g[2]) - max(d[0], g[0])
    ih = min(d[1] + d[3], g[1] + g[3]) - max(d[1], g[1])
    if iw <= 0 or ih <= 0:
        return 0.0
    inter = iw * ih
    union = d[2] * d[3] if crowd else d[2] * d[3] + g[2] * g[3] - inter
    return inter / union if union > 0 else 0.0


def evaluate_image(gts, dts, area, max_det=100):
    lo, hi = AREAS[area]
    g_ig = [bool(g["iscrowd"]) or g["area"] < lo or g["area"] > hi for g in gts]
    order = sorted(range(len(gts)), key=lambda i: g_ig[i])
    gts = [gts[i] for i in order]
    g_ig = [g_ig[i] for i in order]
    dts = sorted(dts, key=lambda d: (-d["score"], d["pred_pos"]))[:max_det]
    T = len(IOU_LEVELS)
    gtm = np.zeros((T, len(gts)), dtype=bool)
    dtm = np.zeros((T, len(dts)), dtype=bool)
    dt_ig = np.zeros((T, len(dts)), dtype=bool)
    for ti, t in enumerate(IOU_LEVELS):
        for di, d in enumerate(dts):
            best = min(t, 1 - 1e-10)
            m = -1
            for gi, g in enumerate(gts):
                if gtm[ti, gi] and not g["iscrowd"]:
                    continue
                if m > -1 and not g_ig[m] and g_ig[gi]:
                    break
                v = box_iou(d["bbox"], g["bbox"], g["iscrowd"])
                if v < best:
                    continue
                best, m = v, gi
            if m == -1:
                continue
            dt_ig[ti, di] = g_ig[m]
            dtm[ti, di] = True
            gtm[ti, m] = True
    d_out = np.array([d["bbox"][2] * d["bbox"][3] < lo or d["bbox"][2] * d["bbox"][3] > hi for d in dts], dtype=bool)
    dt_ig = dt_ig | (~dtm & d_out[None, :])
    return {"scores": [d["score"] for d in dts], "dtm": dtm, "dt_ig": dt_ig, "n_gt": sum(not x for x in g_ig)}


def evaluate(gt_rows, dt_rows):
    """Precision [cls][(t, area, cap)] -> 101 values, recall -> value; classes without counted GT omitted."""
    imgs = sorted({g["image_id"] for g in gt_rows} | {d["image_id"] for d in dt_rows})
    cats = sorted({g["category_id"] for g in gt_rows})
    by_gt, by_dt = {}, {}
    for g in gt_rows:
        by_gt.setdefault((g["image_id"], g["category_id"]), []).append(g)
    for d in dt_rows:
        by_dt.setdefault((d["image_id"], d["category_id"]), []).append(d)
    out = {}
    for c in cats:
        for area in AREAS:
            per_img = []
            for i in imgs:
                gts = by_gt.get((i, c), [])
                dts = by_dt.get((i, c), [])
                if not gts and not dts:
                    continue
                per_img.append(evaluate_image(sorted(gts, key=lambda g: g["gt_pos"]), dts, area))
            npig = sum(e["n_gt"] for e in per_img)
            if npig == 0:
                continue
            for cap in CAPS:
                scores = np.concatenate([e["scores"][:cap] for e in per_img]) if per_img else np.zeros(0)
                order = np.argsort(-scores, kind="mergesort")
                dtm = np.concatenate([e["dtm"][:, :cap] for e in per_img], axis=1)[:, order]
                dti = np.concatenate([e["dt_ig"][:, :cap] for e in per_img], axis=1)[:, order]
                for ti in range(len(IOU_LEVELS)):
                    tps = np.cumsum(dtm[ti] & ~dti[ti]).astype(float)
                    fps = np.cumsum(~dtm[ti] & ~dti[ti]).astype(float)
                    rc = tps / npig
                    pr = tps / (fps + tps + np.spacing(1))
                    recall = rc[-1] if len(rc) else 0.0
                    pr = list(pr)
                    for k in range(len(pr) - 1, 0, -1):
                        if pr[k] > pr[k - 1]:
                            pr[k - 1] = pr[k]
                    inds = np.searchsorted(rc, RECALL_POINTS, side="left")
                    q = np.zeros(len(RECALL_POINTS))
                    for ri, pi in enumerate(inds):
                        if pi < len(pr):
                            q[ri] = pr[pi]
                    out[(c, ti, area, cap)] = (q, recall)
    return out


def summarize(res):
    """The twelve headline metrics from ``evaluate``'s output (None when undefined)."""
    def mean_p(area, cap, ti=None):
        vals = [q for (c, t, a, m), (q, _) in res.items() if a == area and m == cap and (ti is None or t == ti)]
        return float(np.mean(np.concatenate(vals))) if vals else None

    def mean_r(area, cap):
        vals = [r for (c, t, a, m), (_, r) in res.items() if a == area and m == cap]
        return float(np.mean(vals)) if vals else None

    return {"ap": mean_p("all", 100), "ap50": mean_p("all", 100, 0), "ap75": mean_p("all", 100, 5),
            "ap_small": mean_p("small", 100), "ap_medium": mean_p("medium", 100), "ap_large": mean_p("large", 100),
            "ar1": mean_r("all", 1), "ar10": mean_r("all", 10), "ar100": mean_r("all", 100),
            "ar_small": mean_r("small", 100), "ar_medium": mean_r("medium", 100), "ar_large": mean_r("large", 100)}


def greedy(gt_rows, dt_rows, thr=0.5, order="score", classwise=False):
    """Greedy one-to-one matching per (model, image): list of (model, pred_pos, gt_pos, iou)."""
    out = []
    keys = sorted({(d["model"], d["image_id"]) for d in dt_rows})
    for model, img in keys:
        gts = sorted([g for g in gt_rows if g["image_id"] == img], key=lambda g: g["gt_pos"])
        dts = [d for d in dt_rows if d["model"] == model and d["image_id"] == img]
        dts.sort(key=(lambda d: (-d["score"], d["pred_pos"])) if order == "score" else (lambda d: d["pred_pos"]))
        taken = set()
        for d in dts:
            best, bi = 0.0, None
            for g in gts:
                if g["gt_pos"] in taken or (classwise and g["category_id"] != d["category_id"]):
                    continue
                v = box_iou(d["bbox"], g["bbox"], False)
                if v > best:
                    best, bi = v, g["gt_pos"]
            if bi is not None and best >= thr:
                taken.add(bi)
                out.append((model, d["pred_pos"], bi, best))
    return out
