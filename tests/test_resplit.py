"""Images dealt anew: groups of equal pictures, sizes of the splits and the tables written."""

import os
import random
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from boxlake.operators.resplit import SHARES, connected_names, deal
from boxlake.plans import preparation
from boxlake.sources.tables import read_table


def test_long_chains_are_one_group(spark):
    names = [f"{i:03}" for i in range(300)]
    links = list(zip(names, names[1:])) + [("x", "y"), ("z", "y"), ("w", "w")]
    random.Random(1).shuffle(links)
    rows = dict(connected_names(spark.createDataFrame(links, "a string, b string")).collect())
    assert rows == {**dict.fromkeys(names, "000"), "x": "x", "y": "x", "z": "x"}
    assert connected_names(spark.createDataFrame([], "a string, b string")).count() == 0


def test_groups_stay_whole(spark):
    groups = [(f"{g}-{i}", f"{g}-0") for g in range(60) for i in range(1 + g % 7)]
    table = spark.createDataFrame(groups, "name string, group_name string")
    rows = deal(table).collect()
    splits = defaultdict(set)
    for r in rows:
        splits[r["group_name"]].add(r["new_split"])
    assert len(rows) == len(groups) and all(len(s) == 1 for s in splits.values())
    sizes = Counter(r["new_split"] for r in rows)
    assert all(abs(sizes[s] - share * len(groups)) <= 7 for s, share in SHARES.items())
    assert sorted(rows) == sorted(deal(table.orderBy(F.desc("name"))).collect()) != sorted(deal(table, seed=1).collect())


def test_dealt_dataset(spark, data_root):
    root, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="dealt-")
    rows = {r["name"]: r for r in preparation.resplit_dataset(spark, root, out=out).collect()}
    frames, images = read_table(spark, root, "frames").collect(), read_table(spark, root, "images").collect()
    assert set(rows) == {r["name"] for r in frames} | {r["file_name"] for r in images}
    content = defaultdict(set)
    ends = {f"/frames/images/{r['split']}/{r['name']}": r["name"] for r in frames}
    ends |= {f"/coco/{r['split']}/{r['file_name']}": r["file_name"] for r in images}
    for r in read_table(spark, root, "image_files").collect():
        name = next((ends[e] for e in ("/" + r["path"].split("/", k)[-1] for k in range(1, 12)) if e in ends), None)
        if name and r["content"]:
            content[bytes(r["content"])].add(name)
    assert all(len({rows[n]["group_name"] for n in names}) == 1 for names in content.values())
    moved = spark.read.parquet(f"{out}/images").collect()
    assert len(moved) == len(images) == len({(r["split"], r["id"]) for r in moved})
    assert all(r["split"] == rows[r["file_name"]]["new_split"] for r in moved)
    boxes = spark.read.parquet(f"{out}/annotations")
    known = read_table(spark, root, "annotations").join(
        read_table(spark, root, "images").select("split", F.col("id").alias("image_id")), ["split", "image_id"], "left_semi")
    assert boxes.count() == boxes.select("split", "id").distinct().count() == known.count()
    assert spark.read.parquet(f"{out}/frames").count() == len(frames)
    assert abs(sum(r["share"] for r in spark.read.json(f"{out}/report").collect()) - len({r["split"] for r in moved})) < 1e-9
