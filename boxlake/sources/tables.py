"""Explicit schemas and readers for the Parquet tables the jobs consume.

Every read passes its schema, so nested label arrays are never inferred and
only the columns a plan touches are decoded (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOX2D = T.StructType([T.StructField(c, T.DoubleType()) for c in ("x1", "y1", "x2", "y2")])

POLY2D = T.ArrayType(T.StructType([
    T.StructField("vertices", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("types", T.StringType()),
    T.StructField("closed", T.BooleanType()),
]))

LABEL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("attributes", T.StructType([
        T.StructField("occluded", T.BooleanType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("trafficLightColor", T.StringType()),
    ])),
    T.StructField("manualShape", T.BooleanType()),
    T.StructField("box2d", BOX2D),
    T.StructField("poly2d", POLY2D),
])

FRAMES = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("split", T.StringType(), False),
    T.StructField("frame_pos", T.LongType(), False),
    T.StructField("timestamp", T.LongType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("labels", T.ArrayType(LABEL)),
])

IMAGES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("width", T.IntegerType(), False),
    T.StructField("height", T.IntegerType(), False),
    T.StructField("split", T.StringType(), False),
    T.StructField("date_captured", T.TimestampType()),
])

ANNOTATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("image_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("area", T.DoubleType()),
    T.StructField("iscrowd", T.IntegerType()),
    T.StructField("segmentation", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("split", T.StringType()),
    T.StructField("gt_pos", T.LongType()),
])

CATEGORIES = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("supercategory", T.StringType(), False),
])

PREDICTIONS = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("score", T.DoubleType()),
    T.StructField("model", T.StringType()),
    T.StructField("pred_pos", T.LongType()),
])

DETECTIONS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("x1", T.DoubleType()),
    T.StructField("y1", T.DoubleType()),
    T.StructField("x2", T.DoubleType()),
    T.StructField("y2", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("emitted_at", T.TimestampType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

CLASS_MAP = T.StructType([
    T.StructField("model_class_id", T.IntegerType(), False),
    T.StructField("model_class_name", T.StringType(), False),
    T.StructField("category_id", T.IntegerType(), False),
])

BASELINES = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("box_ap", T.DoubleType(), False),
])

SCHEMAS = {
    "frames": FRAMES,
    "images": IMAGES,
    "annotations": ANNOTATIONS,
    "categories": CATEGORIES,
    "predictions": PREDICTIONS,
    "detections": DETECTIONS,
    "image_files": IMAGE_FILES,
    "class_map": CLASS_MAP,
    "baselines": BASELINES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a dataset folder with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
