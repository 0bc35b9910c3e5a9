"""COCO documents and results files: valid JSON, complete, in order, and scored like the tables they come from."""

import io
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from boxlake.operators import coco
from boxlake.operators import matching as M
from boxlake.plans import evaluation, preparation, scoring
from boxlake.sources import json_documents
from boxlake.sources.coco_json import read_coco, read_coco_results, write_coco_documents
from boxlake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_hold_every_record_in_order(spark, data_root, folder):
    root, out = os.path.join(data_root, folder), tempfile.mkdtemp(prefix="export-")
    rows = preparation.export_coco_documents(spark, root, out)
    images, annotations, categories = (read_table(spark, root, t) for t in ("images", "annotations", "categories"))
    report = {r["split"]: r for r in spark.read.json(f"{out}/report").collect()}
    for split in [r[0] for r in images.select("split").union(annotations.select("split")).distinct().collect()]:
        with open(f"{out}/{split}/_annotations.coco.json", encoding="utf-8") as f:
            document = json.load(f)
        assert document["info"]["description"] and document["licenses"] == []
        want = images.where(F.col("split") == split).orderBy("id").collect()
        assert [(r["id"], r["file_name"], r["width"], r["height"]) for r in document["images"]] == [
            (r["id"], r["file_name"], r["width"], r["height"]) for r in want]
        boxes = annotations.where(F.col("split") == split).orderBy("gt_pos").collect()
        want = [(r["id"], r["image_id"], r["category_id"], r["bbox"], r["iscrowd"], r["segmentation"],
                 r["bbox"][2] * r["bbox"][3] if r["area"] is None else r["area"]) for r in boxes if r["bbox"] is not None]
        assert [(r.get("id"), r["image_id"], r["category_id"], r["bbox"], r["iscrowd"], r["segmentation"], r["area"])
                for r in document["annotations"]] == want
        assert report[split]["n_without_box"] == len(boxes) - len(want)
        assert [r["id"] for r in document["categories"]] == [r["id"] for r in categories.orderBy("id").collect()]
        back = rows.where(F.col("split") == split).orderBy("section", "pos").collect()
        assert [(r["section"], r["pos"], r["id"]) for r in back] == [
            (name, i, r.get("id")) for name in ("annotations", "categories", "images") for i, r in enumerate(document[name])]


def test_written_files_score_like_the_tables(spark, data_root):
    root, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="export-")
    preparation.export_coco_documents(spark, root, out)
    results = evaluation.export_coco_results(spark, root, f"{out}/results")
    counts = {r["model"]: (r["n_written"], r["n_rejected"]) for r in spark.read.json(f"{out}/results/report").collect()}
    for model, (written, rejected) in counts.items():
        with open(f"{out}/results/{model}.json", encoding="utf-8") as f:
            assert len(json.load(f)) == written
        assert written + rejected == read_table(spark, root, "predictions").where(F.col("model") == model).count()
    dataset = read_coco(spark, out, ["valid"])
    acc, groups = coco.evaluate(M.gt_boxes(dataset["annotations"], dataset["images"]), M.pred_boxes(
        results.withColumnRenamed("pos", "pred_pos"), dataset["images"], positive=True))
    found = coco.summary_metrics(coco.per_class_metrics(acc, groups), groups).collect()
    want = {(r["model"], r["metric"]): r["value"] for r in evaluation.evaluate_detector(spark, root).collect()}
    assert len(found) == len(want)
    assert all(r["value"] == pytest.approx(want[r["model"], r["metric"]], abs=1e-12) for r in found)


def test_text_and_licenses_are_kept(spark):
    # Made-up names with every character that JSON or a folder name may mistake.
    name = 'a "b"\\ é\U0001f600,\t]x=1%.jpg'
    images = spark.createDataFrame([("a b=%", 2, name, 3, 4), ("a b=%", 1, " ", 3, 4)],
                                   "split string, id bigint, file_name string, width int, height int")
    annotations = spark.createDataFrame([], "split string, id bigint, image_id bigint, category_id int, "
                                        "bbox array<double>, area double, iscrowd int, "
                                        "segmentation array<array<double>>, gt_pos bigint")
    categories = spark.createDataFrame([], "id int, name string, supercategory string")
    meta = spark.createDataFrame([("a b=%", "licenses", '[{"id": 1}]'), ("a b=%", "info", '{"year": 2020}')],
                                 "split string, kind string, record string")
    out = tempfile.mkdtemp(prefix="export-")
    write_coco_documents(images, annotations, categories, out, meta)
    with open(f"{out}/a b=%/_annotations.coco.json", encoding="utf-8") as f:
        document = json.load(f)
    assert [r["file_name"] for r in document["images"]] == [" ", name]
    assert (document["licenses"], document["info"]) == ([{"id": 1}], {"year": 2020})
    assert document["annotations"] == document["categories"] == []


def test_models_without_results_get_an_empty_array(spark, data_root):
    out = tempfile.mkdtemp(prefix="results-")
    summary = {r["model"]: r["n_detections"] for r in scoring.run_scoring(
        spark, os.path.join(data_root, "sf0.001"), out).collect()}
    assert summary == {m: read_coco_results(spark, out, [m]).count() for m in summary}
    none = read_table(spark, os.path.join(data_root, "sf0.001"), "predictions").limit(0)
    from boxlake.sources.coco_json import write_coco_results
    write_coco_results(none, out, ["idle/model"], ["pred_pos"])
    assert read_coco_results(spark, out, ["idle/model"]).count() == 0


@pytest.mark.parametrize("chunk", [1, 3, 1000])
def test_records_are_read_whatever_the_chunks(monkeypatch, chunk):
    monkeypatch.setattr(json_documents, "CHUNK", chunk)
    document = {"n": 125, "images": [{"a": [1, {"b": "]}"}]}, 12.5, "x\\\"", None, True], "annotations": None, "é": {}}
    for indent in (None, 2):
        found = list(json_documents.read_items(io.BytesIO(json.dumps(document, indent=indent).encode()), ["images", "annotations"]))
        assert [(name, pos, json.loads(text)) for name, pos, text in found] == [
            ("n", 0, 125), *[("images", i, x) for i, x in enumerate(document["images"])], ("annotations", 0, None),
            ("é", 0, {})]
    assert [json.loads(x) for _, _, x in json_documents.read_items(io.BytesIO(b" [1 , 23]"), [])] == [1, 23]
    with pytest.raises(ValueError):
        list(json_documents.read_items(io.BytesIO(b'{"images": [1, 2'), ["images"]))


def test_scored_folder_is_written_as_results(spark, data_root):
    out = tempfile.mkdtemp(prefix="scored-")
    rows = scoring.score_image_folder(spark, os.path.join(data_root, "sf0.001"), out=out).collect()
    with open(f"{out}/header_check.json", encoding="utf-8") as f:
        written = json.load(f)
    assert rows and sorted((r["image_id"], r["category_id"], r["bbox"], r["score"]) for r in written) == sorted(
        (r["image_id"], r["category_id"], r["bbox"], r["score"]) for r in rows)
    assert [r["image_id"] for r in written] == sorted(r["image_id"] for r in written)
