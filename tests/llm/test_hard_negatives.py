"""Hard negatives on small made-up vectors with odd rows, against a plain version."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor string, score long"


def plain(rows, is_anchor, positives=5, negatives=5):
    """Every pair compared, in Python's whole numbers."""
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, *_ in rows
              if i is not None and y is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in {r[0]: r for r in sorted(usable, key=lambda r: (r[0], r[2]), reverse=True)}.values():
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, y) for j, w, y in usable if j != i)
        for p, j, _ in [r for r in scored if r[2] == label][:positives]:
            near = [r for r in scored if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p][:negatives]
            out += [(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 40, 5), (65, 64, 130), (33, 70, 99)])
def test_strassen_is_exact(shape):
    draw = np.random.default_rng(sum(shape))
    n, k, m = shape
    for most in (300, 1 << 25):
        a, b = draw.integers(-most, most, (n, k)), draw.integers(-most, most, (k, m))
        assert (hard_negatives.strassen(a, b, 8) == a @ b).all()


@pytest.mark.parametrize("wave", [4, 1000])
def test_equals_comparing_all_pairs(spark, wave):
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 0.2, (4, 9))
    rows = [(i, (centres[i % 4] + draw.normal(0, 0.1, 9)).tolist(), int(i % 4 if i % 5 else (i + 1) % 4), "x", 1)
            for i in range(300)]
    same = rows[7][1]
    rows += [(1000 + i, same, i % 2, None, None) for i in range(60)]  # one very common vector: ties go to smaller ids
    rows += [(None, same, 1, None, None), (2000, None, 1, None, None), (2010, same, None, None, None),
             (2020, [None] * 9, 1, None, None), (2030, [math.nan] * 9, 1, None, None), (2040, [math.inf], 1, None, None),
             (2050, [], 1, None, None), (2060, same[:4], 1, None, None), (2070, [-x for x in same], 1, None, None)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3),
                                               F.col("vec_id") % 10 == 0, wave=wave)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_repeated_and_missing_rows(spark):
    near, far = [0.5, 0.5], [0.5, 0.45]
    rows = [(0, near, 1, None, None), (0, near, 1, None, None), (1, near, 1, None, None), (2, far, 2, None, None),
            (2, far, 2, None, None)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [(r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"]) for r in found.collect()] == [
        (0, 1, 1, 2), (0, 1, 2, 2)]
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
