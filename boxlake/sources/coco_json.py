"""Reading and writing label files as they are exported: per-split frame-label JSON and COCO JSON documents.

Frame labels come as one JSON array per split; Spark's multi-line JSON
reader parses each with an explicit schema, and the record's position in its
file becomes ``frame_pos``.

A COCO document is one JSON object per split holding ``images``,
``annotations`` and ``categories``. Spark's file readers skip names starting
with ``_`` (the usual ``_annotations.coco.json``), so the documents are read
by a Python data source with one partition per file; it emits one row per
record with its kind and position, and Spark parses the records with
explicit schemas. A document is streamed by one task; import once, then work
from the Parquet tables. Results files, a JSON array per model, are read and
both kinds of files are written in the same way.
"""

from __future__ import annotations

import json
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from boxlake.session import ship_package
from boxlake.sources.json_documents import open_store, read_items, write_documents
from boxlake.sources.tables import ANNOTATIONS, CATEGORIES, FRAMES, IMAGES

# COCO file names tried in order in each split folder before any other JSON file.
COCO_FILE_NAMES = ["_annotations.coco.json", "instances_train.json", "instances_val.json", "instances_test.json",
                   "instances_default.json", "annotations.json"]
COCO_SPLITS = ["train", "valid", "val", "test"]
SECTIONS = ["images", "annotations", "categories"]
#: All fields that a record of any section may have.
RECORD = ("id bigint, file_name string, width int, height int, image_id bigint, category_id int, bbox array<double>, "
          "area double, iscrowd int, segmentation array<array<double>>, name string, supercategory string")


def read_frame_json(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Frame label records of each split's JSON array file, with split and position in the file.

    A missing file is an error. Each file is read whole by one task, so the
    row order within it is the file order.
    """
    record = T.StructType([f for f in FRAMES.fields if f.name not in ("split", "frame_pos")])
    parts = []
    for split, path in paths.items():
        df = spark.read.option("multiLine", "true").schema(record).json(path)
        # A multi-line JSON file is not split: it is one partition (id 0), where
        # monotonically increasing ids are exactly the record positions.
        parts.append(df.withColumn("split", F.lit(split)).withColumn("frame_pos", F.monotonically_increasing_id()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[f.name for f in FRAMES.fields])


class _CocoPartition(InputPartition):
    def __init__(self, split: str, path: str):
        super().__init__((split, path))
        self.split, self.path = split, path


class _CocoReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.files = json.loads(options["files"])

    def partitions(self):
        return [_CocoPartition(s, p) for s, p in self.files]

    def read(self, partition):
        store, path = open_store(partition.path)
        with store.open_input_stream(path) as f:
            for kind, pos, record in read_items(f, SECTIONS):
                if kind not in SECTIONS or record != "null":
                    yield partition.split, kind or "results", pos, record


class CocoJsonSource(DataSource):
    """Rows (split, kind, pos, record) of COCO JSON documents; option ``files`` = JSON [[split, path], ...]."""

    @classmethod
    def name(cls) -> str:
        return "coco_json"

    def schema(self) -> str:
        return "split string, kind string, pos bigint, record string"

    def reader(self, schema):
        return _CocoReader(self.options)


def find_coco_files(spark: SparkSession, root: str, splits=COCO_SPLITS) -> list[tuple[str, str]]:
    """(split, file) for each split folder of ``root``: a known file name first, else any JSON file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for split in splits:
        folder = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{split}")
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            continue
        names = sorted(st.getPath().getName() for st in fs.listStatus(folder) if st.isFile())
        pick = next((n for n in COCO_FILE_NAMES if n in names), None) or next(
            (n for n in names if n.endswith(".json")), None)
        if pick:
            found.append((split, f"{root.rstrip('/')}/{split}/{pick}"))
    return found


def _records(spark: SparkSession, files: list[tuple[str, str]]) -> DataFrame:
    ship_package(spark)
    spark.dataSource.register(CocoJsonSource)
    return spark.read.format("coco_json").option("files", json.dumps(files)).load()


def read_coco(spark: SparkSession, root: str, splits=COCO_SPLITS) -> dict[str, DataFrame]:
    """images, annotations, categories (and info/licenses as JSON text) of every split found.

    Absent arrays give no rows; ``gt_pos`` is the annotation's position in its file.
    """
    rows = _records(spark, find_coco_files(spark, root, splits))

    def parsed(kind: str, schema: T.StructType, extra: list[str]) -> DataFrame:
        fields = T.StructType([f for f in schema.fields if f.name not in extra])
        sel = rows.where(F.col("kind") == kind).select("split", "pos", F.from_json("record", fields).alias("r"))
        return sel.select("split", "pos", "r.*")

    images = parsed("images", IMAGES, ["split"]).drop("pos")
    ann = parsed("annotations", ANNOTATIONS, ["split", "gt_pos"]).withColumnRenamed("pos", "gt_pos")
    cats = parsed("categories", CATEGORIES, []).drop("pos")
    meta = rows.where(F.col("kind").isin("info", "licenses")).select("split", "kind", "record")
    return {"images": images, "annotations": ann, "categories": cats, "meta": meta}


def read_coco_records(spark: SparkSession, root: str, splits: list[str]) -> DataFrame:
    """Every record of the splits' documents in one table: ``split, section, pos`` and all fields of any section."""
    rows = _records(spark, find_coco_files(spark, root, splits)).where(F.col("kind").isin(SECTIONS))
    return rows.select("split", F.col("kind").alias("section"), "pos", F.from_json("record", RECORD).alias("r")).select(
        "split", "section", "pos", "r.*")


def write_coco_documents(images: DataFrame, annotations: DataFrame, categories: DataFrame, root: str,
                         meta: DataFrame | None = None, description: str = "Object detection dataset") -> DataFrame:
    """Write ``{root}/{split}/_annotations.coco.json`` for each split of the images or annotations.

    Images and categories come in order of their ids, annotations in order of
    ``gt_pos``. Annotations without a box are left out, and a missing area is the
    box's. ``meta`` (as ``read_coco`` gives it) supplies info and licenses.
    Returns the numbers written and left out: ``split, n_images, n_annotations, n_without_box``.
    """
    counts = (images.groupBy("split").agg(F.count(F.lit(1)).alias("n_images")).join(
        annotations.groupBy("split").agg(F.count("bbox").alias("n_annotations"),
                                         F.count_if(F.col("bbox").isNull()).alias("n_without_box")), "split", "full")
        .na.fill(0))
    report = counts.collect()  # one row per split
    kept = {(r["split"], r["kind"]): r["record"] for r in meta.collect()} if meta is not None else {}
    spark = images.sparkSession
    splits = spark.createDataFrame([(r["split"],) for r in report], "split string")
    area = F.coalesce("area", F.get("bbox", 2) * F.get("bbox", 3)).alias("area")
    sections = {
        "images": images.withColumn("at", F.col("id")).select(
            "split", "at", F.struct(*[c for c in images.columns if c != "split"]).alias("r")),
        "annotations": annotations.where(F.col("bbox").isNotNull()).select("split", F.col("gt_pos").alias("at"), F.struct(
            "id", "image_id", "category_id", "bbox", area, "iscrowd", "segmentation").alias("r")),
        "categories": categories.crossJoin(F.broadcast(splits)).select(
            "split", F.col("id").cast("bigint").alias("at"), F.struct(*categories.columns).alias("r"))}
    records = reduce(DataFrame.unionByName, [
        rows.select(F.col("split").alias("document"), F.lit(name).alias("section"), "at", F.to_json("r").alias("record"))
        for name, rows in sections.items()])
    documents = {}
    for r in report:
        info = kept.get((r["split"], "info"), json.dumps({"description": description}))
        start = f'{{"info": {info},\n"licenses": {kept.get((r["split"], "licenses"), "[]")},\n"images": [\n'
        documents[r["split"]] = (f"{root.rstrip('/')}/{r['split']}/{COCO_FILE_NAMES[0]}", [
            (start, "images"), ('\n],\n"annotations": [\n', "annotations"), ('\n],\n"categories": [\n', "categories"),
            ("\n]}\n", "")])
    write_documents(records, ["at"], documents)
    return spark.createDataFrame(report, counts.schema)


def results_path(root: str, model: str) -> str:
    return f"{root.rstrip('/')}/{quote(model, safe=' ')}.json"


def write_coco_results(results: DataFrame, root: str, models: list[str], order: list[str]) -> None:
    """Write each model's results as one JSON array, in the given order; a model without any gets an empty one."""
    records = results.select(F.col("model").alias("document"), F.lit("results").alias("section"), *order, F.to_json(
        F.struct("image_id", "category_id", "bbox", "score")).alias("record"))
    write_documents(records, order, {m: (results_path(root, m), [("[\n", "results"), ("\n]\n", "")]) for m in models})


def read_coco_results(spark: SparkSession, root: str, models: list[str]) -> DataFrame:
    """``model, pos, image_id, category_id, bbox, score`` of the models' results files."""
    rows = _records(spark, [(m, results_path(root, m)) for m in models])
    fields = "image_id bigint, category_id int, bbox array<double>, score double"
    return rows.select(F.col("split").alias("model"), "pos", F.from_json("record", fields).alias("r")).select(
        "model", "pos", "r.*")
