"""What the repair, label-file, leakage and miss jobs write, and misses against a plain version."""

import glob
import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boxlake.plans import evaluation, preparation, scoring
from boxlake.sources.tables import FRAMES, IMAGES, read_table


def test_repair_writes_clean_and_rejected_records(spark, data_root):
    root, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="repair-")
    rows = {(r["split"], r["gt_pos"]): r for r in preparation.repair_coco_dataset(spark, root, out).collect()}
    source = {(r["split"], r["gt_pos"]): r for r in read_table(spark, root, "annotations").collect()}
    clean = {(r["split"], r["gt_pos"]): r for r in spark.read.parquet(f"{out}/annotations").collect()}
    rejected = {(r["split"], r["gt_pos"]): r for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert set(clean) == {k for k, r in rows.items() if r["reason"] is None}
    assert set(rejected) == set(rows) - set(clean) and set(rows) == set(source)
    assert all((r["bbox"], r["area"]) == (rows[k]["bbox"], rows[k]["area"]) for k, r in clean.items())
    assert all({c: r[c] for c in source[k].asDict()} == source[k].asDict() for k, r in rejected.items())
    content = [str({c: v for c, v in source[k].asDict().items() if c != "gt_pos"}) for k in clean]
    assert len(set(content)) == len(content)
    report = spark.read.json(f"{out}/report").collect()
    assert sum(r["n"] for r in report if r["reason"] == "kept") == len(clean)
    assert sum(r["n"] for r in report) == len(rows)


def test_label_files_can_be_written_again(spark, data_root):
    root, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="labels-")
    rows = preparation.convert_frames_to_label_files(spark, root, out).collect()
    lines = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["label_pos"]):
        lines[r["split"], r["name"].rsplit(".", 1)[0]].append((r["class_id"], r["cx"], r["cy"], r["w"], r["h"]))
    files = glob.glob(f"{out}/labels/*/*.txt")
    report = {r["split"]: r for r in spark.read.json(f"{out}/report").collect()}
    assert len(files) == sum(r["frames_kept"] for r in report.values())
    assert sum(r["kept"] for r in report.values()) == len(rows)
    for path in files:
        split, name = path[:-len(".txt")].rsplit("/", 2)[1:]
        with open(path) as f:
            found = [tuple(float(x) for x in line.split()) for line in f]
        assert found == lines.get((split, name), [])
    with open(f"{out}/dataset.yaml") as f:
        assert len([x for x in f if x.startswith("  ")]) == 13
    before = {p: os.stat(p).st_mtime_ns for p in files}
    preparation.convert_frames_to_label_files(spark, root, out)
    assert before == {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{out}/labels/*/*.txt")}


def test_leaked_images_name_their_counterpart(spark):
    root, out = tempfile.mkdtemp(prefix="leak-"), tempfile.mkdtemp(prefix="leaked-") + "/rows"
    # Made-up files: b.jpg is c.jpg under another name, A.jpg differs from a.jpg in case, and empty files never match.
    frames = [("a.jpg", "train"), ("c.jpg", "train"), ("e.jpg", "train"), ("a.jpg", "val"), ("b.jpg", "val"), ("A.jpg", "val"),
              ("f.jpg", "val")]
    content = {"a.jpg": b"1", "b.jpg": b"2", "c.jpg": b"2", "A.jpg": b"3", "e.jpg": b"", "f.jpg": b""}
    spark.createDataFrame([(n, s, i, None, None, None) for i, (n, s) in enumerate(frames)], FRAMES).write.parquet(
        f"{root}/frames.parquet")
    spark.createDataFrame([], IMAGES).write.parquet(f"{root}/images.parquet")
    spark.createDataFrame([(f"/s/frames/images/{s}/{n}", None, len(content[n]), bytearray(content[n])) for n, s in frames],
                          "path string, modification_time timestamp, length bigint, content binary").write.parquet(
        f"{root}/image_files.parquet")
    rows = {(r["train_set"], r["eval_set"]): r for r in preparation.audit_split_leakage(spark, root, out).collect()}
    assert len(rows) == 6 and sum(r["leaked"] for r in rows.values()) == 2
    assert rows["frames/train", "frames/val"][2:] == (4, 1, 2, 2, 0.5)
    assert {(r["name"], r["train_name"]) for r in spark.read.parquet(out).collect()} == {("a.jpg", "a.jpg"), ("b.jpg", "c.jpg")}


def overlap(a, b):
    w = min(a[0] + a[2], b[0] + b[2]) - max(a[0], b[0])
    h = min(a[1] + a[3], b[1] + b[3]) - max(a[1], b[1])
    shared = max(0, w) * max(0, h)
    union = a[2] * a[3] + b[2] * b[3] - shared
    return shared / union if union > 0 else 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_misses_have_the_first_cause_that_applies(spark, data_root, folder):
    root, out = os.path.join(data_root, folder), tempfile.mkdtemp(prefix="misses-")
    found = evaluation.diagnose_misses(spark, root, out=out).collect()
    valid = {r["id"] for r in read_table(spark, root, "images").where("split = 'valid'").collect()}
    objects, boxes = defaultdict(list), defaultdict(list)
    for r in read_table(spark, root, "annotations").where("split = 'valid' and bbox is not null").collect():
        objects[r["image_id"]].append(r)
    preds = read_table(spark, root, "predictions").where("bbox is not null and score is not null")
    sure = preds.where("score >= 0.25")
    tags = scoring.O.tag_outcomes(evaluation._gt(spark, root), evaluation._preds(spark, root).where("score >= 0.25"),
                                  modes=["classwise"]).collect()
    wrong = {(t["model"], t["pos"]) for t in tags if t["kind"] == "pred" and t["outcome"] == "fp"}
    missed = {(t["model"], t["pos"]) for t in tags if t["kind"] == "gt" and t["outcome"] == "fn"}
    for r in preds.where((F.get("bbox", 2) > 0) & (F.get("bbox", 3) > 0)).collect():
        boxes[r["model"], r["image_id"]].append(r)
    want = {}
    for image in valid & set(objects):
        for g in objects[image]:
            for model in {m for m, _ in missed} if not g["iscrowd"] else ():
                if (model, g["gt_pos"]) not in missed:
                    continue
                causes = [4]
                for p in boxes[model, image]:
                    iou, same, high = overlap(g["bbox"], p["bbox"]), p["category_id"] == g["category_id"], p["score"] >= 0.25
                    causes += [i for i, hit in enumerate([
                        high and same and iou >= 0.5, high and not same and iou >= 0.5 and (model, p["pred_pos"]) in wrong,
                        not high and same and iou >= 0.5, high and same and iou >= 0.1]) if hit]
                want[model, g["gt_pos"]] = ["shared", "misclassified", "low_score", "mislocated", "undetected"][min(causes)]
    assert {(r["model"], r["gt_pos"]): r["cause"] for r in found} == want and len(found) == len(want)
    assert sure.count() and len(set(want.values())) >= 3
    scenes = {r["id"]: r for r in preparation.attach_scene_attributes(spark, root).collect()}
    assert all((r["weather"], r["scene"], r["timeofday"]) == scenes[r["image_id"]][2:] for r in found)
    counts = spark.read.json(out)
    assert counts.where("attribute = 'size'").agg(F.sum("n")).first()[0] == len(found)


def test_subset_copies_the_files_of_every_split(spark, data_root):
    root, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="subset-")
    rows = preparation.create_training_subset(spark, root, out=out).collect()
    paths = {(r["split"], r["id"]): r for r in preparation.resolve_asset_paths(spark, root).collect()}
    counts = {(r["split"], r["status"]): r["n"] for r in spark.read.json(f"{out}/reports/copied").collect()}
    for split in {r["split"] for r in rows}:
        own = [r for r in rows if r["split"] == split]
        stored = {r["file_name"] for r in own if paths[split, r["id"]]["priority"] == 1}
        assert set(os.listdir(f"{out}/files/{split}")) == stored
        assert counts[split, "copied"] + counts[split, "missing"] == len(own) and counts[split, "copied"] >= len(stored)
    assert spark.read.parquet(f"{out}/images").count() == len(rows)
    assert spark.read.json(f"{out}/reports/drift").count() and spark.read.json(f"{out}/reports/validation").count()


def test_conversion_writes_tables_and_documents(spark, data_root):
    root, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="conversion-")
    audit = {r["split"]: r for r in preparation.run_conversion(spark, root, out).collect()}
    for split, r in audit.items():
        with open(f"{out}/documents/{split}/_annotations.coco.json", encoding="utf-8") as f:
            document = json.load(f)
        assert (len(document["images"]), len(document["annotations"])) == (r["images_kept"], r["boxes_kept"])
        assert [a["id"] for a in document["annotations"]] == list(range(1, r["boxes_kept"] + 1))
    assert spark.read.parquet(f"{out}/annotations").count() == sum(r["boxes_kept"] for r in audit.values())
