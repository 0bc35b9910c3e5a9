"""Preparation jobs over a dataset folder: COCO conversion, subsets, validation and lookups."""

from __future__ import annotations

import json
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.operators import label_files as LF
from boxlake.operators import leakage, repair, resplit
from boxlake.operators import prepare as PP
from boxlake.session import work_folder
from boxlake.sources import files as FS
from boxlake.sources.coco_json import read_coco_records, write_coco_documents
from boxlake.sources.tables import read_table


def _reader(spark: SparkSession, root: str):
    def read(name: str) -> DataFrame:
        return read_table(spark, root, name)
    return read


def coco_split_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = _reader(spark, root)
    return PP.coco_split_inventory(t("images"), t("annotations"), t("categories"))


def size_buckets(spark: SparkSession, root: str) -> DataFrame:
    return PP.size_buckets(read_table(spark, root, "annotations"))


def attach_scene_attributes(spark: SparkSession, root: str, split: str = "valid") -> DataFrame:
    out = PP.attach_scene_attributes(read_table(spark, root, "images"), read_table(spark, root, "frames"), split)
    return out.select("id", "file_name", "weather", "scene", "timeofday")


def resolve_asset_paths(spark: SparkSession, root: str) -> DataFrame:
    return PP.resolve_asset_paths(read_table(spark, root, "images"), read_table(spark, root, "image_files"))


def upsert_frames(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of frame records into the latest-version table at ``target``.

    Each merge writes a new numbered snapshot next to the previous ones and
    returns the table as read back from it; re-applying a batch yields an
    identical snapshot. Only committed snapshots are read, so a merge that
    failed part-way is ignored by the next one.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    versions, taken = [], []
    if fs.exists(jvm_path):
        for st in fs.listStatus(jvm_path):
            name = st.getPath().getName()
            if name.startswith("v="):
                taken.append(int(name[2:]))
                # Only committed snapshots count; a run that died mid-write leaves no marker.
                if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    versions.append(int(name[2:]))
        versions.sort()
    current = None
    if versions:
        current = spark.read.parquet(f"{target}/v={versions[-1]}")
    nxt = max(taken) + 1 if taken else 1
    PP.merge_latest(current, batch).write.mode("overwrite").parquet(f"{target}/v={nxt}")
    return spark.read.parquet(f"{target}/v={nxt}")


def upsert_frame_labels(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply every frame record, split by split, to a latest-version table keyed by (split, name)."""
    target = target or work_folder(spark, "frame-labels")
    frames = read_table(spark, root, "frames")
    table = None
    for split in [r[0] for r in frames.select("split").distinct().orderBy("split").collect()]:
        table = upsert_frames(spark, frames.where(F.col("split") == split), target)
    if table is None:
        return PP.latest_view(PP.merge_latest(None, frames))
    return PP.latest_view(table)


def convert_frames_to_coco(spark: SparkSession, root: str) -> DataFrame:
    t = _reader(spark, root)
    return PP.convert_frames_to_coco(t("frames"), t("image_files"), t("categories"))


def run_conversion(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Convert every split's frame labels to a COCO dataset under ``out`` and return the audit.

    The dataset is written as Parquet tables and as one COCO document per split in ``{out}/documents``.
    """
    t = _reader(spark, root)
    frames, files, cats = t("frames"), t("image_files"), t("categories")
    images = PP.converted_images(frames, files)
    ann = PP.convert_frames_to_coco(frames, files, cats).withColumn(
        "segmentation", F.array().cast("array<array<double>>"))
    classes = PP.evaluation_categories(cats).select(F.col("category_id").alias("id"), F.col("_cname").alias("name"))
    FS.write_coco(images, ann, classes, out)
    write_coco_documents(images, ann.withColumn("gt_pos", F.col("id")), classes, f"{out}/documents")
    return PP.conversion_audit(frames, files, cats)


def export_coco_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each split as one COCO document under ``out``, and return the records read back from them.

    ``{out}/report`` holds the numbers of records written and left out per split.
    """
    out = out or work_folder(spark, "coco-documents")
    t = _reader(spark, root)
    report = write_coco_documents(t("images"), t("annotations"), t("categories"), out)
    report.write.mode("overwrite").json(f"{out}/report")
    return read_coco_records(spark, out, [r["split"] for r in report.collect()])


def repair_coco_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clip boxes and drop records that can't be trained on; one row per record with its reason, null where kept.

    With ``out``, the clean dataset is written there, rejected records unchanged
    to ``{out}/quarantine`` and their numbers per split and reason to ``{out}/report``.
    """
    t = _reader(spark, root)
    judged = repair.judge_annotations(t("annotations"), t("images"))
    if out:
        judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        FS.write_coco(t("images"), repair.repaired(judged), t("categories"), out)
        judged.where(F.col("reason").isNotNull()).drop("clipped").write.mode("overwrite").parquet(f"{out}/quarantine")
        judged.groupBy("split", F.coalesce("reason", F.lit("kept")).alias("reason")).agg(
            F.count(F.lit(1)).alias("n")).write.mode("overwrite").json(f"{out}/report")
    box = F.when(F.col("reason").isNull(), F.col("clipped"))
    return judged.select("split", "gt_pos", "reason", box.alias("bbox"), (F.get(box, 2) * F.get(box, 3)).alias("area"))


def convert_frames_to_label_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Frame labels as relative boxes of the one-stage detector's classes, one row per box.

    With ``out``, each frame's boxes are written to ``{out}/labels/{split}/{frame}.txt``,
    the classes and folders to ``{out}/dataset.yaml`` and the numbers dropped to ``{out}/report``.
    """
    t = _reader(spark, root)
    frames = LF.latest_frames(t("frames"), t("image_files"))
    labels = LF.relative_labels(frames, t("class_map"))
    if out:
        texts = LF.label_texts(frames, labels)
        FS.write_texts(texts.select(F.concat(F.lit("labels/"), "split", F.lit("/"), "file", F.lit(".txt")).alias("file"),
                                    "text"), out)
        names = t("class_map").groupBy("model_class_id").agg(F.min("model_class_name")).orderBy("model_class_id").collect()
        splits = [r[0] for r in t("frames").select("split").distinct().orderBy("split").collect()]
        lines = [*[f"{s}: images/{s}" for s in splits], "names:", *[f"  {i}: {json.dumps(name)}" for i, name in names]]
        FS.write_texts(spark.createDataFrame([("dataset.yaml", "\n".join(lines) + "\n")], "file string, text string"), out)
        LF.conversion_report(frames, labels).write.mode("overwrite").json(f"{out}/report")
    return labels.where(F.col("outcome") == "kept").select("split", "name", "label_pos", "class_id", "cx", "cy", "w", "h")


def audit_split_leakage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Evaluation images found in each training set, by name or content; with ``out``, the images are written there."""
    t = _reader(spark, root)
    sets = leakage.image_sets(t("frames"), t("images"))
    leaked = leakage.leaked_images(sets, leakage.content_prints(t("image_files")))
    if out:
        leaked.write.mode("overwrite").parquet(out)
        leaked = spark.read.parquet(out)
    return leakage.leakage_counts(sets, leaked)


def resplit_dataset(spark: SparkSession, root: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Every image name with its new split; names of one picture always go together.

    With ``out``, frames, COCO images and annotations are written there under their
    new split, and ``{out}/report`` holds the class shares of each.
    """
    t = _reader(spark, root)
    dealt = resplit.deal(resplit.picture_groups(t("frames"), t("images"), t("image_files")), seed)
    if out:
        dealt = dealt.persist(StorageLevel.MEMORY_AND_DISK)
        frames, images, annotations = resplit.dealt_tables(dealt, t("frames"), t("images"), t("annotations"))
        frames.write.mode("overwrite").partitionBy("split").parquet(f"{out}/frames")
        paths = FS.write_coco(images, annotations, t("categories"), out)
        resplit.class_shares(spark.read.parquet(paths["annotations"])).write.mode("overwrite").json(f"{out}/report")
    return dealt


def conversion_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _reader(spark, root)
    return PP.conversion_audit(t("frames"), t("image_files"), t("categories"))


def ensure_splits(spark: SparkSession, root: str) -> DataFrame:
    return PP.ensure_splits(read_table(spark, root, "images")).select("split", "id", "file_name")


def class_image_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _reader(spark, root)
    return PP.class_image_coverage(t("images"), t("annotations"), t("categories"))


def approx_class_image_coverage(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    t = _reader(spark, root)
    out = PP.class_image_coverage(t("images"), t("annotations"), t("categories"), approx_rsd=rsd)
    return out.select("split", "category_id", "name", F.col("n_images").alias("n_images_est"),
                      F.col("pct").alias("pct_est"))


def validate_dataset(spark: SparkSession, root: str) -> DataFrame:
    return PP.validate_dataset(read_table(spark, root, "images"), read_table(spark, root, "annotations"))


def _subset(spark: SparkSession, root: str, ratio: float, seed: int):
    images, ann = read_table(spark, root, "images"), read_table(spark, root, "annotations")
    drawn = PP.stratified_images(images, ann, "train", ratio, seed)
    return images, ann, drawn


def create_training_subset(spark: SparkSession, root: str, ratio: float = 0.1, seed: int = 42,
                           out: str | None = None) -> DataFrame:
    """Stratified subset of the train split with other splits passed through.

    With ``out``, the subset's images, annotations (orphans excluded) and
    categories are written there, the validation and drift reports beside
    them, and the image files of every split copied, with the numbers copied and
    missing in ``reports/copied``; a failed validation is reported, not raised.
    """
    images, ann, drawn = _subset(spark, root, ratio, seed)
    sub_images = PP.subset_images(images, drawn)
    if out:
        cats = read_table(spark, root, "categories")
        sub_ann = PP.annotations_of_images(ann, sub_images)
        FS.write_coco(sub_images, sub_ann, cats, out)
        FS.write_metrics({"validation": PP.validate_dataset(sub_images, sub_ann),
                          "drift": PP.subset_drift(images, ann, cats, drawn)}, f"{out}/reports")
        files = read_table(spark, root, "image_files")
        splits = [r[0] for r in sub_images.select("split").distinct().orderBy("split").collect()]
        copied = [FS.copy_selected_images(sub_images, files, f"{out}/files/{split}", split).withColumn(
            "split", F.lit(split)) for split in splits]
        reduce(DataFrame.unionByName, copied).write.mode("overwrite").json(f"{out}/reports/copied")
    return sub_images.select("split", "id", "file_name", "width", "height")


def subset_drift(spark: SparkSession, root: str, ratio: float = 0.1, seed: int = 42) -> DataFrame:
    images, ann, drawn = _subset(spark, root, ratio, seed)
    return PP.subset_drift(images, ann, read_table(spark, root, "categories"), drawn)


def list_images(spark: SparkSession, root: str) -> DataFrame:
    return FS.list_images(read_table(spark, root, "image_files"))


def copy_selected_images(spark: SparkSession, root: str, split: str = "valid", dest: str | None = None) -> DataFrame:
    dest = dest or work_folder(spark, f"images-{split}")
    return FS.copy_selected_images(read_table(spark, root, "images"), read_table(spark, root, "image_files"),
                                   dest, split)
