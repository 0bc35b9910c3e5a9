"""Profiling distributions checked against NumPy on the sf0.01 box table."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from boxlake.plans import profiling


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def boxes(spark, folder):
    return profiling.profile_boxes(spark, folder).toPandas()


def preset_frames(b):
    la = np.log10(np.maximum(b["area"], 1.0))
    return {
        "log_area": (b.assign(v=la, category_name=None), ["split"], 120),
        "aspect": (b.assign(v=np.minimum(b["aspect_ratio"], 10.0), category_name=None), ["split"], 120),
        "class_log_area": (b.assign(v=la), ["category_name", "split"], 60),
        "class_aspect": (b.assign(v=np.minimum(b["aspect_ratio"], 8.0)), ["category_name", "split"], 60),
    }


def test_histograms_match_numpy(spark, folder, boxes):
    got = profiling.density_histograms(spark, folder).toPandas()
    for preset, (df, by, bins) in preset_frames(boxes).items():
        for key, part in df.groupby(by):
            key = key if isinstance(key, tuple) else (key,)
            v = part["v"].to_numpy()
            lo, hi = v.min(), v.max()
            rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
            n, edges = np.histogram(v, bins=bins, range=rng)
            dens, _ = np.histogram(v, bins=bins, range=rng, density=True)
            sel = got[got.preset == preset]
            sel = sel[(sel.split == key[-1])]
            sel = sel[sel.category_name == key[0]] if len(key) == 2 else sel[sel.category_name.isna()]
            sel = sel.sort_values("bin")
            assert list(sel["n"]) == list(n), (preset, key)
            assert np.allclose(sel["density"], dens, rtol=1e-9)
            assert np.allclose(sel["lo"], edges[:-1], rtol=1e-12) and np.allclose(sel["hi"], edges[1:], rtol=1e-12)


def test_kernel_density_matches_numpy(spark, folder, boxes):
    got = profiling.kernel_density(spark, folder).toPandas()
    checked = 0
    for preset, (df, by, _) in preset_frames(boxes).items():
        for key, part in df.groupby(by):
            key = key if isinstance(key, tuple) else (key,)
            v = part["v"].to_numpy()
            sel = got[(got.preset == preset) & (got.split == key[-1])]
            sel = sel[sel.category_name == key[0]] if len(key) == 2 else sel[sel.category_name.isna()]
            if len(v) < 2 or np.std(v, ddof=1) == 0:
                assert sel.empty
                continue
            b = np.std(v, ddof=1) * len(v) ** -0.2
            x = np.linspace(v.min() - 3 * b, v.max() + 3 * b, 200)
            dens = np.exp(-((x[:, None] - v[None, :]) / b) ** 2 / 2).sum(axis=1) / (len(v) * b * math.sqrt(2 * math.pi))
            sel = sel.sort_values("point")
            assert np.allclose(sel["x"], x, rtol=1e-9, atol=1e-12)
            rel = np.max(np.abs(sel["density"].to_numpy() - dens) / np.maximum(dens, 1e-300))
            assert rel < 1e-9, (preset, key, rel, len(sel))
            checked += 1
    assert checked > 10


def test_instances_per_image_matches_numpy(spark, folder, boxes):
    got = profiling.instances_per_image(spark, folder).toPandas()
    k = boxes.groupby(["category_name", "split", "image_id"]).size().rename("k").reset_index()
    for (cls, split), part in k.groupby(["category_name", "split"]):
        v = part["k"].to_numpy().astype(float)
        bins = int(min(v.max(), 50))
        rng = (v.min() - 0.5, v.max() + 0.5) if v.min() == v.max() else (v.min(), v.max())
        n, _ = np.histogram(v, bins=bins, range=rng)
        sel = got[(got.category_name == cls) & (got.split == split)].sort_values("bin")
        assert list(sel["n_images"]) == list(n)
        assert (sel["max_count"] == v.max()).all()


def test_approx_quartiles_within_rank_error(spark, folder, boxes):
    got = profiling.approx_area_quartiles(spark, folder).toPandas()
    b = profiling.profile_boxes(spark, folder).selectExpr(
        "split", "category_name", "log10(greatest(area, 1.0D)) as v").toPandas()
    for row in got.itertuples():
        v = np.sort(b[(b.category_name == row.category_name) & (b.split == row.split)]["v"].to_numpy())
        assert row.n == len(v)
        for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            ranks = np.flatnonzero(v == q)
            assert ranks.size and np.min(np.abs(ranks - p * (len(v) - 1))) <= 0.01 * len(v) + 1
        assert row.q1 <= row.median <= row.q3


def test_sample_per_class_sizes(spark, folder, boxes):
    got = profiling.sample_per_class(spark, folder, n=50).toPandas()
    sizes = boxes.groupby("category_name").size()
    counts = got.groupby("category_name").size()
    for cls, n in sizes.items():
        assert counts.get(cls, 0) == min(50, n)
    again = profiling.sample_per_class(spark, folder, n=50).toPandas()
    key = ["split", "frame_pos", "label_pos"]
    assert sorted(map(tuple, got[key].values)) == sorted(map(tuple, again[key].values))
    assert pd.Series(got["marker"]).between(2, 30).all()
