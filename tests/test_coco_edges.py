"""Models and classes that leave nothing to score still get their rows."""

import time

import pyarrow as pa
import pytest

from boxlake.operators import coco
from boxlake.plans import evaluation
from boxlake.sources.tables import ANNOTATIONS, BASELINES, CATEGORIES, IMAGES, PREDICTIONS


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two images; class 2 has only a negative area, class 3 only a crowd; all results of one model are unusable."""
    root = str(tmp_path_factory.mktemp("edges"))
    box, other = [10.0, 10.0, 50.0, 50.0], [400.0, 300.0, 20.0, 20.0]
    tables = {
        "images": (IMAGES, [(1, "a.jpg", 1280, 720, "valid", None), (2, "b.jpg", 1280, 720, "valid", None)]),
        "annotations": (ANNOTATIONS, [(1, 1, 1, box, 2500.0, 0, [], "valid", 0), (2, 1, 2, other, -5.0, 0, [], "valid", 1),
                                      (3, 2, 3, box, 2500.0, 1, [], "valid", 2)]),
        "predictions": (PREDICTIONS, [(1, 1, box, 0.9, "good", 0), (2, 1, other, 0.3, "good", 1), (1, 1, None, 0.9, "idle", 0),
                                      (9, 1, box, 0.9, "idle", 1)]),
        "categories": (CATEGORIES, [(i, f"c{i}", "all") for i in range(1, 4)]),
        "baselines": (BASELINES, [("published", 50.0)])}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_every_model_has_results(spark, root):
    found = {(r["model"], r["metric"]): r["value"] for r in evaluation.evaluate_detector(spark, root).collect()}
    assert len(found) == 24 and found["good", "ap_large"] is found["idle", "ap_large"] is None
    assert (found["good", "ap"], found["idle", "ap"]) == pytest.approx((1, 0))
    for query, idle in ((evaluation.greedy_matches, 3), (evaluation.confusion_matrix, 16), (evaluation.f1_sweep, 18),
                        (evaluation.image_error_counts, 2), (evaluation.gt_vs_pred_counts, 3)):
        rows = [r for r in query(spark, root).collect() if r["model"] == "idle"]
        assert len(rows) == idle, query.__name__
    sweep = [r for r in evaluation.f1_sweep(spark, root).collect() if r["model"] == "idle"]
    assert all((r["tp"], r["fp"], r["fn"], r["f1"]) == (0, 0, 3, 0) for r in sweep)


def test_classes_without_a_valid_area_keep_their_row(spark, root):
    rows = {r["category_id"]: r for r in evaluation.per_class_ap(spark, root).collect() if r["model"] == "good"}
    assert set(rows) == {1, 2}
    assert (rows[1]["ap"], rows[1]["ap_medium"], rows[1]["rank"], rows[1]["mean_ap"]) == pytest.approx((1, 1, 1, 1))
    assert (rows[2]["ap"], rows[2]["ap50"], rows[2]["rank"]) == (None, None, 2)
    assert evaluation.failure_table(spark, root).count() == 4
    assert {r["category_id"] for r in evaluation.worst_classes(spark, root).collect()} == {1}


def test_baselines_come_with_the_headline_values(spark, root, tmp_path):
    rows = evaluation.benchmark_against_baselines(spark, root, out=str(tmp_path / "ap")).collect()
    found = {r["model"]: (r["model_ap"], r["difference"], r["beats"], r["n_beaten"]) for r in rows}
    assert found["good"] == pytest.approx((100, 50, True, 1)) and found["idle"] == pytest.approx((0, -50, False, 0))
    written = {(r["model"], r["metric"]): r["value"] for r in spark.read.json(str(tmp_path / "ap")).collect()}
    assert len(written) == 12 and written["good", "ap50"] == pytest.approx(100)
    sizes = {(r["model"], r["size"]): (r["map"], r["ar"]) for r in evaluation.metrics_by_size(spark, root).collect()}
    assert sizes["good", "medium"] == pytest.approx((1, 1)) and sizes["idle", "medium"] == pytest.approx((0, 0))
    assert sizes["good", "small"] == (None, None)


def test_equal_boxes_are_taken_one_by_one(spark):
    """Two equal GT boxes serve two predictions, a crowd region any number, and a third prediction stays unmatched."""
    box = (10.0, 10.0, 50.0, 50.0)
    gt = spark.createDataFrame([(1, 0, 1, *box, 2500.0, 0)] * 2 + [(2, 1, 1, *box, 2500.0, 1)],
                               "image_id long, gt_pos long, gt_category int, gx double, gy double, gw double, gh double, "
                               "gt_area double, iscrowd int")
    preds = spark.createDataFrame([("m", i, 3 * i + k, 1, *box, 0.9 - k / 10) for i in (1, 2, 3) for k in range(3)],
                                  "model string, image_id long, pred_pos long, pred_category int, px double, py double, "
                                  "pw double, ph double, score double")
    found = {(r["image_id"], r["rank"]): (r["tp_bits"] & 1, r["ig_bits"] & 1) for r in coco.match_detections(gt, preds).collect()}
    assert found == {(1, 1): (1, 0), (1, 2): (1, 0), (1, 3): (0, 0), **{(2, k): (0, 1) for k in (1, 2, 3)},
                     **{(3, k): (0, 0) for k in (1, 2, 3)}}


def test_many_small_groups_are_matched_together():
    """A hundred thousand images with one pair each take about a second, not minutes."""
    n = 100_000
    pair = {"rank": 1, "g": 1, "iou": 0.8, "area": 2500.0, "crowd": False}
    kind = pa.list_(pa.struct([("rank", pa.int32()), ("g", pa.int32()), ("iou", pa.float64()), ("area", pa.float64()), ("crowd", pa.bool_())]))
    batch = pa.RecordBatch.from_arrays([pa.array(["m"] * n), pa.array(range(n)), pa.array([1] * n), pa.array([[pair]] * n, kind)],
                                       ["model", "image_id", "pred_category", "pairs"])
    begun = time.process_time()
    rows = next(coco._match_batches(iter([batch])))
    assert time.process_time() - begun < 10
    assert set(rows.column("tp").flatten().to_pylist()) == {0b1111111 | 0b1111111 << 20}
