"""Properties: IoU agrees with a plain formula, is symmetric and bounded; partitioning changes nothing."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boxlake.functions.ordering import running_sums
from boxlake.operators import matching as M
from tests import coco_bruteforce as B
from tests.test_evaluation import made_up_tables

coord = st.floats(min_value=-50, max_value=1500, allow_nan=False, allow_infinity=False)
size = st.floats(min_value=0, max_value=400, allow_nan=False, allow_infinity=False)
box = st.tuples(coord, coord, size, size)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(box, box), min_size=30, max_size=60))
def test_iou_matches_formula_and_is_symmetric(spark, pairs):
    rows = [(i, *a, *b) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, px double, py double, pw double, ph double, "
                                     "gx double, gy double, gw double, gh double")
    swapped = df.select("i", *[F.col(a).alias(b) for a, b in zip(
        ["gx", "gy", "gw", "gh", "px", "py", "pw", "ph"], ["px", "py", "pw", "ph", "gx", "gy", "gw", "gh"])])
    got = {r.i: r.iou for r in df.select("i", M.iou_expr().alias("iou")).collect()}
    back = {r.i: r.iou for r in swapped.select("i", M.iou_expr().alias("iou")).collect()}
    for i, (a, b) in enumerate(pairs):
        want = B.box_iou(a, b, False)
        assert math.isclose(got[i], want, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(got[i], back[i], rel_tol=1e-12, abs_tol=1e-12)
        assert 0.0 <= got[i] <= 1.0 + 1e-12


def test_matching_ignores_partitioning(spark):
    images, ann, preds = made_up_tables(spark, seed=21)
    gt, p = M.gt_boxes(ann, images), M.pred_boxes(preds, images)
    base = sorted(tuple(r) for r in M.greedy_match(gt, p).collect())
    for n in (1, 7, 23):
        again = sorted(tuple(r) for r in M.greedy_match(gt.repartition(n), p.repartition(n)).collect())
        assert again == base


def test_running_sums_split_large_groups_exactly(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5000).alias("o"),
                                     (F.col("id") % 5).alias("v"))
    plain = {(r.g, r.o): r.before_v for r in running_sums(df, ["g"], ["o"], ["v"]).collect()}
    from boxlake.functions import ordering
    old = ordering.MAX_GROUP_ROWS
    ordering.MAX_GROUP_ROWS = 10
    try:
        split = {(r.g, r.o): r.before_v for r in running_sums(df, ["g"], ["o"], ["v"]).collect()}
        numbered = {(r.g, r.o): r.row for r in ordering.row_numbers(df, ["g"], ["o"]).collect()}
    finally:
        ordering.MAX_GROUP_ROWS = old
    assert split == plain
    pdf = df.toPandas().sort_values(["g", "o"])
    pdf["want"] = pdf.groupby("g")["v"].cumsum() - pdf["v"]
    assert all(plain[(g, o)] == w for g, o, w in zip(pdf.g, pdf.o, pdf.want))
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    assert all(numbered[(g, o)] == r for g, o, r in zip(pdf.g, pdf.o, pdf["rank"]))


def test_exact_quantiles_split_path_equals_builtin(spark):
    from boxlake.functions.ordering import exact_quantiles

    df = spark.range(0, 3000).select((F.col("id") % 4).alias("g"), ((F.col("id") * 37) % 101 / 7.0).alias("v"),
                                     F.col("id").alias("k"))
    probs = {"p5": 0.05, "q1": 0.25, "med": 0.5, "p95": 0.95}
    small = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, tie_cols=["k"], with_count="n").collect()}
    split = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, tie_cols=["k"], with_count="n",
                                             max_in_memory=10).collect()}
    for g in small:
        for name in [*probs, "n"]:
            assert math.isclose(small[g][name], split[g][name], rel_tol=1e-12), (g, name)
