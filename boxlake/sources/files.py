"""Image stores and COCO files: listing, copying and writing datasets and results.

Listing and copying work on a file table with columns ``path``, ``length``
and ``content`` (what ``spark.read.format("binaryFile")`` returns), so the
same code runs over a catalogued listing or a live directory scan. Copies
are written by the executors through Arrow's filesystem layer, which
resolves local paths as well as cluster filesystems, and are idempotent.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.operators.prepare import COCO_PATH, IMAGE_EXTENSIONS, stored_files
from boxlake.session import boxlake_session, ship_package
from boxlake.sources.json_documents import full_path, open_store


def scan_image_dir(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Scan a directory of images as a file table (path, modification_time, length, content)."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(root)


def list_images(files: DataFrame, extensions=IMAGE_EXTENSIONS) -> DataFrame:
    """Image files of a file table: known extensions in any case, hidden files left out.

    ``content`` is not selected, so a Parquet or binaryFile scan never reads the bytes.
    """
    base = F.substring_index("path", "/", -1)
    ext = F.lower(F.substring_index(base, ".", -1))
    keep = (~base.startswith(".")) & base.contains(".") & ext.isin(list(extensions))
    return files.select("path", base.alias("file_name"), "length").where(keep)


def _copy_partition(dest: str):
    def run(batches):
        from pyarrow.fs import FileType
        filesystem, root = open_store(dest)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            status = []
            for name, content, length in zip(pdf["file_name"], pdf["content"], pdf["length"]):
                if content is None:
                    status.append("missing")
                    continue
                target = f"{root.rstrip('/')}/{name}"
                info = filesystem.get_file_info(target)
                if info.type == FileType.File and info.size == length:
                    status.append("copied")
                    continue
                with filesystem.open_output_stream(target) as out:
                    out.write(content)
                status.append("copied")
            yield pd.DataFrame({"file_name": pdf["file_name"], "status": status})
    return run


def copy_selected_images(images: DataFrame, image_files: DataFrame, dest: str, split: str = "valid") -> DataFrame:
    """Copy the stored files of one split's images to ``dest`` by base name; count copied and missing.

    The manifest is the split's images left-joined to files stored as
    ``.../coco/{split}/{file_name}``. Executors write the found files; a file
    already present with the same length is not written again.
    """
    # Paths are chosen on metadata alone; the bytes are joined once, by path, at the end.
    found = (stored_files(image_files.select("path"), COCO_PATH, "coco").where(F.col("folder") == split)
             .groupBy(F.col("fname").alias("file_name")).agg(F.min("path").alias("path")))
    manifest = images.where(F.col("split") == split).select("file_name").join(found, "file_name", "left")
    manifest = manifest.join(image_files.select("path", "length", "content"), "path", "left").select(
        "file_name", "content", "length")
    ship_package(boxlake_session(images))
    copied = manifest.mapInPandas(_copy_partition(full_path(images.sparkSession, dest)), "file_name string, status string")
    counts = copied.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    statuses = images.sparkSession.createDataFrame([("copied",), ("missing",)], "status string")
    return statuses.join(counts, "status", "left").select("status", F.coalesce("n", F.lit(0).cast("long")).alias("n"))


def _write_texts(root: str):
    def run(batches):
        store, base = open_store(root)
        made = set()
        for pdf in batches:
            changed = []
            for name, text in zip(pdf["file"], pdf["text"], strict=True):
                data, target = text.encode(), f"{base.rstrip('/')}/{name}"
                folder = target.rsplit("/", 1)[0]
                if folder not in made:
                    store.create_dir(folder, recursive=True)
                    made.add(folder)
                info = store.get_file_info(target)
                same = info.is_file and info.size == len(data)
                if same:
                    with store.open_input_stream(target) as old:
                        same = old.read() == data
                if not same:
                    with store.open_output_stream(target) as out:
                        out.write(data)
                changed.append(not same)
            yield pd.DataFrame({"changed": changed})
    return run


def write_texts(texts: DataFrame, root: str) -> int:
    """Write each row's ``text`` to ``{root}/{file}`` and return how many files changed.

    Tasks write their own files, however many there are. A file that already
    holds its text is left alone, so that a repeated or restarted run is harmless.
    """
    ship_package(texts.sparkSession)
    done = texts.select("file", "text").mapInPandas(_write_texts(full_path(texts.sparkSession, root)), "changed boolean")
    return done.agg(F.count_if("changed")).first()[0]


def write_coco(images: DataFrame, annotations: DataFrame, categories: DataFrame, root: str) -> dict[str, str]:
    """Write a COCO dataset as Parquet tables partitioned by split (categories shared)."""
    out = {}
    for name, df, by in (("images", images, "split"), ("annotations", annotations, "split"),
                         ("categories", categories, None)):
        path = os.path.join(root, name)
        writer = df.write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(path)
        out[name] = path
    return out


def write_metrics(tables: dict[str, DataFrame], root: str, run: dict[str, str] | None = None) -> dict[str, str]:
    """Write metric tables as JSON with run metadata columns (model name, score cut, time...)."""
    out = {}
    for name, df in tables.items():
        for k, v in (run or {}).items():
            df = df.withColumn(f"run_{k}", F.lit(str(v)))
        path = os.path.join(root, name)
        df.write.mode("overwrite").json(path)
        out[name] = path
    return out
