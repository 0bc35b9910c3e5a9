"""Label file readers: round trips through the exported JSON shapes, written to a fresh folder."""

import json
import os
import tempfile

from boxlake.sources.coco_json import read_coco, read_frame_json


def test_coco_documents_round_trip(spark):
    root = tempfile.mkdtemp(prefix="coco-")
    # Made-up COCO documents; the train file uses the underscore name Spark's file readers skip.
    docs = {
        "train": ("_annotations.coco.json", {
            "info": {"description": "made up"}, "licenses": [],
            "images": [{"id": 0, "file_name": "a.jpg", "width": 1280, "height": 720},
                       {"id": 1, "file_name": "b.jpg", "width": 1280, "height": 720}],
            "annotations": [{"id": 1, "image_id": 0, "category_id": 3, "bbox": [1.0, 2.0, 3.0, 4.0], "area": 12.0,
                             "iscrowd": 0, "segmentation": []},
                            {"id": 2, "image_id": 1, "category_id": 1, "bbox": [5.0, 6.0, 7.0, 8.0], "area": None,
                             "iscrowd": 0, "segmentation": []}],
            "categories": [{"id": 1, "name": "bike", "supercategory": "road-objects"},
                           {"id": 3, "name": "train", "supercategory": "road-objects"}]}),
        "valid": ("other.json", {"images": [{"id": 0, "file_name": "c.jpg", "width": 1920, "height": 1080}]}),
    }
    for split, (name, doc) in docs.items():
        os.makedirs(os.path.join(root, split))
        with open(os.path.join(root, split, name), "w") as f:
            json.dump(doc, f)
    out = read_coco(spark, root)
    imgs = sorted((r.split, r.id, r.file_name, r.width) for r in out["images"].collect())
    assert imgs == [("train", 0, "a.jpg", 1280), ("train", 1, "b.jpg", 1280), ("valid", 0, "c.jpg", 1920)]
    ann = sorted((r.split, r.gt_pos, r.id, r.image_id, r.category_id, tuple(r.bbox), r.area)
                 for r in out["annotations"].collect())
    assert ann == [("train", 0, 1, 0, 3, (1.0, 2.0, 3.0, 4.0), 12.0), ("train", 1, 2, 1, 1, (5.0, 6.0, 7.0, 8.0), None)]
    assert out["categories"].count() == 2
    assert {r.kind for r in out["meta"].collect()} == {"info", "licenses"}


def test_frame_json_keeps_file_order(spark):
    root = tempfile.mkdtemp(prefix="frames-")
    # Made-up frame records, including a null label list and a polygon-only label.
    recs = [{"name": f"f{i}.jpg", "timestamp": 10000, "attributes": {"weather": "clear"},
             "labels": None if i == 2 else [{"id": i, "category": "car", "box2d": {"x1": 0.0, "y1": 0.0, "x2": 5.0,
                                                                                  "y2": 5.0}},
                                            {"id": None, "category": "lane", "poly2d": [
                                                {"vertices": [[0.0, 1.0]], "types": "L", "closed": False}]}]}
            for i in range(25)]
    path = os.path.join(root, "train.json")
    with open(path, "w") as f:
        json.dump(recs, f)
    df = read_frame_json(spark, {"train": path}).orderBy("frame_pos").collect()
    assert [r.frame_pos for r in df] == list(range(25))
    assert [r.name for r in df] == [f"f{i}.jpg" for i in range(25)]
    assert df[2].labels is None and df[3].labels[1].box2d is None


def test_evaluation_run_writes_every_table(spark, data_root):
    from boxlake.plans import evaluation

    out = tempfile.mkdtemp(prefix="eval-")
    paths = evaluation.run_evaluation(spark, os.path.join(data_root, "sf0.01"), out, run={"name": "check"})
    assert {"metrics", "per_class_ap", "pr_curves", "confusion_matrix", "f1_sweep", "failure_table"} <= set(paths)
    metrics = spark.read.json(paths["metrics"])
    assert metrics.count() == 24 and {"run_split", "run_name"} <= set(metrics.columns)


def test_profile_run_writes_every_table(spark, data_root):
    from boxlake.plans import profiling

    out = tempfile.mkdtemp(prefix="profile-")
    paths = profiling.run_profile(spark, os.path.join(data_root, "sf0.01"), out)
    assert {"boxes", "dataset_summary", "anomaly_report", "edge_case_manifest", "flagged_images_per_class"} <= set(paths)
    counts = spark.read.parquet(paths["flagged_images_per_class"])
    assert counts.count() > 0


def test_ids_by_name_rank(spark):
    from boxlake.operators.inference import image_ids_by_name

    files = spark.createDataFrame([("b.jpg",), ("a.jpg",), ("c.png",), ("a.jpg",)], "file_name string")
    got = sorted((r.file_name, r.image_id) for r in image_ids_by_name(files).collect())
    assert got == [("a.jpg", 0), ("b.jpg", 1), ("c.png", 2)]


def test_batch_detect_with_stub_detector(spark):
    import pytest
    from pyspark.sql import functions as F

    from boxlake.operators.inference import batch_detect, header_detector, normalize_detections
    from boxlake.sources.tables import CLASS_MAP, IMAGES

    # Made-up files: two valid image headers, one empty file, one file that makes the stub fail.
    files = spark.createDataFrame([
        ("/s/coco/test/a.jpg", b"\xff\xd8\xff\xe0rest"), ("/s/coco/test/b.png", b"\x89PNG\r\n\x1a\nrest"),
        ("/s/coco/test/c.jpg", b""), ("/s/coco/test/bad.jpg", b"boom")], "path string, content binary")
    images = spark.createDataFrame([(0, "a.jpg", 1280, 720, "test", None), (1, "b.png", 1280, 720, "test", None),
                                    (2, "c.jpg", 1280, 720, "test", None)], IMAGES)
    class_map = spark.createDataFrame([], CLASS_MAP)

    def make_stub():
        base = header_detector()

        def detect(content):
            if content == b"boom":
                raise ValueError("unreadable")
            return [*base(content), (3, 10.123, 20.0, 40.0, 60.0, 0.2)]
        return detect

    raw = batch_detect(files, make_stub, "transformer_m640")
    got = sorted((r.file_name, r.class_id) for r in raw.collect())
    assert got == [("a.jpg", 3), ("a.jpg", 9), ("b.png", 3), ("b.png", 9), ("c.jpg", 3)]
    res = normalize_detections(raw, images, class_map).orderBy("image_id").collect()
    assert [(r.image_id, r.category_id, list(r.bbox), r.score) for r in res] == [
        (0, 10, [0.0, 0.0, 1280.0, 720.0], 1.0), (1, 10, [0.0, 0.0, 1280.0, 720.0], 1.0)]
    with pytest.raises(Exception):
        batch_detect(files, make_stub, "m", on_error="raise").agg(F.count(F.lit(1))).collect()


def test_approx_coverage_within_five_percent(spark, data_root):
    from boxlake.plans import preparation

    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        exact = {(r.split, r.category_id): r for r in preparation.class_image_coverage(spark, root).collect()}
        approx = {(r.split, r.category_id): r for r in preparation.approx_class_image_coverage(spark, root).collect()}
        assert set(exact) == set(approx)
        for k, e in exact.items():
            a = approx[k]
            assert abs(a.n_images_est - e.n_images) <= 0.05 * e.n_images
            assert abs(a.pct_est - e.pct) <= 0.05 * e.pct
            assert a.name == e.name
