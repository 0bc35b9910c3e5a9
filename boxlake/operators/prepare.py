"""Preparing COCO datasets: conversion from frame labels, subsets, validation and lookups.

A COCO export is three DataFrames (images, annotations, categories) with a
``split`` column; ids restart in each split, so every join key carries the
split. Category and class-map tables are tiny dimensions and are broadcast;
everything else is joined on equi-keys and left to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxlake.functions.geometry import FRAME_HEIGHT, FRAME_WIDTH, size_bucket
from boxlake.functions.ordering import row_numbers
from boxlake.operators.profile import SCENE_KEYS, scene_value

# Store layouts of the image files: '.../coco/{split}/{file}' and '.../frames/images/{split}/{name}'.
COCO_PATH = r"/coco/([^/]+)/([^/]+)$"
FRAME_PATH = r"/frames/images/([^/]+)/([^/]+)$"

# Image file extensions that are listed (compared lower-cased).
IMAGE_EXTENSIONS = ["jpg", "jpeg", "png", "bmp", "webp"]

# Evaluation classes are the category ids 1 to 10; id 0 is the export's umbrella class.
EVAL_CATEGORY_IDS = (1, 10)


def stored_files(image_files: DataFrame, pattern: str, store: str) -> DataFrame:
    """(store, folder split, file name, path) of files matching a store layout."""
    out = image_files.select(
        "path", F.lit(store).alias("store"),
        F.regexp_extract("path", pattern, 1).alias("folder"),
        F.regexp_extract("path", pattern, 2).alias("fname"))
    return out.where(F.col("fname") != "")


def coco_split_inventory(images: DataFrame, annotations: DataFrame, categories: DataFrame) -> DataFrame:
    """Images, annotations, annotated images and categories per split of the export."""
    n_img = images.groupBy("split").agg(F.count(F.lit(1)).alias("n_images"))
    n_ann = annotations.groupBy("split").agg(F.count(F.lit(1)).alias("n_annotations"))
    annotated = (images.select("split", "id").join(
        annotations.select("split", F.col("image_id").alias("id")), ["split", "id"], "left_semi")
        .groupBy("split").agg(F.count_distinct("id").alias("n_annotated_images")))
    n_cat = categories.agg(F.count(F.lit(1)).alias("n_categories"))
    out = n_img.join(n_ann, "split", "full").join(annotated, "split", "left").crossJoin(F.broadcast(n_cat))
    zero = F.lit(0).cast("long")
    return out.select("split", *[F.coalesce(F.col(c), zero).alias(c)
                                 for c in ("n_images", "n_annotations", "n_annotated_images")], "n_categories")


def annotation_area(bbox: Column, area: Column) -> Column:
    """Stored area, or ``w*h`` of the box when the stored area is null."""
    return F.coalesce(area, F.get(bbox, 2) * F.get(bbox, 3))


def size_buckets(annotations: DataFrame) -> DataFrame:
    """small / medium / large label of every annotation record by its area."""
    area = annotation_area(F.col("bbox"), F.col("area"))
    return annotations.select("split", "gt_pos", area.alias("area_used"), size_bucket(area).alias("size"))


def latest_scene_attributes(frames: DataFrame, split_order: Sequence[str] = ("train", "val")) -> DataFrame:
    """Scene attributes of the last record of each frame name (train records, then val, by position)."""
    order = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in split_order]), F.col("split")),
                       F.lit(len(split_order) + 1))
    return frames.groupBy("name").agg(
        F.max_by("attributes", F.struct(order.alias("o"), F.col("frame_pos"))).alias("attributes"))


def attach_scene_attributes(images: DataFrame, frames: DataFrame, split: str | None = "valid",
                            unmatched: str | None = "unknown") -> DataFrame:
    """weather, scene and timeofday of each image's source frame, matched by exact file name.

    A missing key or a null map gives 'unknown'; an image with no source frame
    gets ``unmatched`` ('unknown' for slicing metrics, None when enriching).
    """
    if split is not None:
        images = images.where(F.col("split") == split)
    latest = latest_scene_attributes(frames).withColumn("_found", F.lit(True))
    joined = images.join(latest, images["file_name"] == latest["name"], "left")
    cols = []
    for k in SCENE_KEYS:
        v = scene_value(F.col("attributes"), k)
        cols.append(F.when(F.col("_found").isNull(), F.lit(unmatched).cast("string")).otherwise(v).alias(k))
    return joined.select("split", "id", "file_name", *cols)


def resolve_asset_paths(images: DataFrame, image_files: DataFrame,
                        coco_order: Sequence[str] = ("train", "valid", "test"),
                        frame_order: Sequence[str] = ("train", "val")) -> DataFrame:
    """Stored file of every image: own split under coco (1), other coco splits (2), frame store (3)."""
    cands = stored_files(image_files, COCO_PATH, "coco").unionByName(stored_files(image_files, FRAME_PATH, "frames"))
    j = images.select("split", "id", "file_name").join(cands, F.col("file_name") == F.col("fname"))

    def pos(order: Sequence[str]) -> Column:
        return F.coalesce(F.array_position(F.array(*[F.lit(s) for s in order]), F.col("folder")), F.lit(99))

    prio = (F.when((F.col("store") == "coco") & (F.col("folder") == F.col("split")), 1)
            .when(F.col("store") == "coco", 2).otherwise(3))
    sub = F.when(F.col("store") == "coco", pos(coco_order)).otherwise(pos(frame_order))
    best = j.groupBy("split", "id").agg(F.min(F.struct(prio.alias("p"), sub.alias("s"), F.col("path"))).alias("b"))
    out = images.select("split", "id").join(best, ["split", "id"], "left")
    return out.select("split", "id", F.col("b.path").alias("path"), F.col("b.p").cast("int").alias("priority"))


def frame_versions(frames: DataFrame) -> DataFrame:
    """One version row per frame record: key, position, scene values (null when absent) and box count."""
    n_boxes = F.coalesce(F.size(F.filter(F.col("labels.box2d"), lambda b: b.isNotNull())), F.lit(0))
    return frames.select(
        "split", "name", "frame_pos",
        *[F.try_element_at(F.col("attributes"), F.lit(k)).alias(k) for k in SCENE_KEYS],
        n_boxes.cast("int").alias("n_boxes"))


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge frame versions into the latest-version table keyed by (split, name).

    The table keeps the latest record's values and the sorted set of record
    positions seen for the key, so applying a batch twice changes nothing.
    """
    incoming = frame_versions(batch).select(
        "split", "name", "frame_pos", *SCENE_KEYS, "n_boxes", F.array(F.col("frame_pos")).alias("positions"))
    rows = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    merged = rows.groupBy("split", "name").agg(
        F.max_by(F.struct("frame_pos", *SCENE_KEYS, "n_boxes"), F.col("frame_pos")).alias("r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("positions"))
    return merged.select("split", "name", "r.frame_pos", *[f"r.{k}" for k in SCENE_KEYS], "r.n_boxes", "positions")


def latest_view(table: DataFrame) -> DataFrame:
    """The latest-version table as users read it: one row per key with its version count."""
    return table.select("split", "name", "frame_pos", *SCENE_KEYS, "n_boxes",
                        F.size("positions").cast("long").alias("versions"))


def evaluation_categories(categories: DataFrame) -> DataFrame:
    lo, hi = EVAL_CATEGORY_IDS
    return categories.where(F.col("id").between(lo, hi)).select(
        F.col("name").alias("_cname"), F.col("id").alias("category_id"))


def _clip(v: Column, lo: float | None, hi: float | None) -> Column:
    clipped = F.greatest(v, F.lit(lo)) if lo is not None else F.least(v, F.lit(hi))
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(clipped)


def converted_labels(frames: DataFrame, image_files: DataFrame, categories: DataFrame,
                     width: float = FRAME_WIDTH, height: float = FRAME_HEIGHT) -> DataFrame:
    """Every box label of every frame with its conversion outcome.

    ``outcome`` is 'kept', 'skipped_class' or 'skipped_size' for frames whose
    file exists, and 'missing_frame' otherwise. Clipped corners, the category
    id and the (frame, label) position come along for the kept rows.
    """
    files = stored_files(image_files, FRAME_PATH, "frames").select(
        F.col("folder").alias("split"), F.col("fname").alias("name")).distinct().withColumn("_has_file", F.lit(True))
    fr = frames.join(files, ["split", "name"], "left")
    slim = F.arrays_zip(F.col("labels.category").alias("category"), F.col("labels.box2d").alias("box2d"))
    labels = fr.select("split", "frame_pos", "name", F.coalesce("_has_file", F.lit(False)).alias("has_file"),
                       F.posexplode(slim).alias("label_pos", "l")).where(F.col("l.box2d").isNotNull())
    cats = F.broadcast(evaluation_categories(categories))
    labels = labels.join(cats, F.col("l.category") == F.col("_cname"), "left")
    b = F.col("l.box2d")
    x1, y1 = _clip(b["x1"], 0.0, None), _clip(b["y1"], 0.0, None)
    x2, y2 = _clip(b["x2"], None, float(width)), _clip(b["y2"], None, float(height))
    labels = labels.select("split", "frame_pos", "name", "has_file", "label_pos", "category_id",
                           x1.alias("x1"), y1.alias("y1"), (x2 - x1).alias("w"), (y2 - y1).alias("h"))
    outcome = (F.when(~F.col("has_file"), "missing_frame")
               .when(F.col("category_id").isNull(), "skipped_class")
               .when(F.coalesce((F.col("w") > 0) & (F.col("h") > 0), F.lit(False)), "kept")
               .otherwise("skipped_size"))
    return labels.withColumn("outcome", outcome)


def convert_frames_to_coco(frames: DataFrame, image_files: DataFrame, categories: DataFrame,
                           width: float = FRAME_WIDTH, height: float = FRAME_HEIGHT) -> DataFrame:
    """COCO annotations converted from frame labels, with gap-free 1-based ids per split.

    Ids follow (frame_pos, label position) and are assigned by distributed
    row numbers, so no split is numbered in a single task.
    """
    kept = converted_labels(frames, image_files, categories, width, height).where(F.col("outcome") == "kept")
    numbered = row_numbers(kept, ["split"], ["frame_pos", "label_pos"], out="id")
    return numbered.select(
        "split", F.col("id").cast("long"), F.col("frame_pos").alias("image_id"), F.col("category_id").cast("int"),
        F.array("x1", "y1", "w", "h").alias("bbox"), (F.col("w") * F.col("h")).alias("area"),
        F.lit(0).alias("iscrowd"))


def converted_images(frames: DataFrame, image_files: DataFrame, width: int = FRAME_WIDTH,
                     height: int = FRAME_HEIGHT) -> DataFrame:
    """COCO image records of the converted frames: id = frame position; frames without files dropped."""
    files = stored_files(image_files, FRAME_PATH, "frames").select(
        F.col("folder").alias("split"), F.col("fname").alias("name"))
    kept = frames.join(files, ["split", "name"], "left_semi")
    return kept.select("split", F.col("frame_pos").alias("id"), F.col("name").alias("file_name"),
                       F.lit(width).alias("width"), F.lit(height).alias("height"))


def conversion_audit(frames: DataFrame, image_files: DataFrame, categories: DataFrame) -> DataFrame:
    """Per split: frames kept and missing, boxes kept and box labels skipped for class or size."""
    files = stored_files(image_files, FRAME_PATH, "frames").select(
        F.col("folder").alias("split"), F.col("fname").alias("name")).distinct().withColumn("_f", F.lit(1))
    fr = frames.select("split", "name").join(files, ["split", "name"], "left").groupBy("split").agg(
        F.count_if(F.col("_f").isNotNull()).alias("images_kept"),
        F.count_if(F.col("_f").isNull()).alias("images_missing"))
    labels = converted_labels(frames, image_files, categories).groupBy("split").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("kept", "skipped_class", "skipped_size")])
    out = fr.join(labels, "split", "left")
    zero = F.lit(0).cast("long")
    return out.select("split", "images_kept", "images_missing",
                      F.coalesce("kept", zero).alias("boxes_kept"),
                      F.coalesce("skipped_class", zero).alias("skipped_class"),
                      F.coalesce("skipped_size", zero).alias("skipped_size"))


def ensure_splits(images: DataFrame) -> DataFrame:
    """Rename split 'val' to 'valid'; when no 'test' split exists, add a copy of 'valid' as 'test'."""
    renamed = images.withColumn("split", F.when(F.col("split") == "val", "valid").otherwise(F.col("split")))
    has_test = renamed.agg(F.max(F.col("split") == "test").alias("_has_test"))
    copy = (renamed.where(F.col("split") == "valid").crossJoin(F.broadcast(has_test))
            .where(~F.coalesce(F.col("_has_test"), F.lit(False))).drop("_has_test")
            .withColumn("split", F.lit("test")))
    return renamed.unionByName(copy)


def annotations_of_images(annotations: DataFrame, images: DataFrame) -> DataFrame:
    """Annotations whose (split, image_id) names an image; orphans excluded."""
    ids = images.select("split", F.col("id").alias("image_id"))
    return annotations.join(ids, ["split", "image_id"], "left_semi")


def class_image_coverage(images: DataFrame, annotations: DataFrame, categories: DataFrame,
                         approx_rsd: float | None = None) -> DataFrame:
    """Distinct images per split and class, and their share of the split's images.

    With ``approx_rsd`` the distinct count comes from HyperLogLog++ sketches
    (fixed memory per group whatever its size) instead of an exact distinct.
    """
    ann = annotations_of_images(annotations, images).select("split", "category_id", "image_id")
    if approx_rsd is None:
        per = ann.distinct().groupBy("split", "category_id").agg(F.count(F.lit(1)).alias("n_images"))
    else:
        per = ann.groupBy("split", "category_id").agg(
            F.approx_count_distinct("image_id", approx_rsd).cast("double").alias("n_images"))
    totals = images.groupBy("split").agg(F.count(F.lit(1)).alias("_total"))
    names = F.broadcast(categories.select(F.col("id").alias("category_id"), "name"))
    out = per.join(totals, "split").join(names, "category_id", "left")
    return out.select("split", "category_id", "name", "n_images",
                      (100.0 * F.col("n_images") / F.col("_total")).alias("pct"))


# Annotation fields that must be present in every record.
REQUIRED_FIELDS = ["id", "image_id", "category_id", "bbox", "area"]


def validate_dataset(images: DataFrame, annotations: DataFrame, first: int = 5) -> DataFrame:
    """Per split and check: failing record count and the first few failing positions."""
    ids = images.select("split", F.col("id").alias("image_id")).distinct().withColumn("_img", F.lit(True))
    ann = annotations.join(ids, ["split", "image_id"], "left")
    checks = F.array(
        F.when(F.col("_img").isNull(), F.lit("orphan")),
        *[F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED_FIELDS])
    fails = ann.select("split", "gt_pos", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check"))
    counts = fails.groupBy("split", "check").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("split", "check").orderBy("gt_pos")
    firsts = (fails.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= first)
              .groupBy("split", "check").agg(F.sort_array(F.collect_list("gt_pos")).alias("first_five")))
    splits = images.select("split").union(annotations.select("split")).distinct()
    names = ["orphan", *[f"missing_{c}" for c in REQUIRED_FIELDS]]
    grid = splits.crossJoin(F.broadcast(
        images.sparkSession.createDataFrame([(c,) for c in names], "check string")))
    rec = (grid.join(counts, ["split", "check"], "left").join(firsts, ["split", "check"], "left")
           .select("split", "check", F.coalesce("n", F.lit(0).cast("long")).alias("n"),
                   F.coalesce("first_five", F.array().cast("array<bigint>")).alias("first_five")))
    n_img = images.groupBy("split").agg(F.count(F.lit(1)).alias("_ni"))
    n_ann = annotations.groupBy("split").agg(F.count(F.lit(1)).alias("_na"))
    tables = splits.join(n_img, "split", "left").join(n_ann, "split", "left").select(
        "split", F.explode(F.array(
            F.struct(F.lit("no_images").alias("check"), F.when(F.col("_ni").isNull(), 1).otherwise(0).alias("n")),
            F.struct(F.lit("no_annotations").alias("check"),
                     F.when(F.col("_na").isNull(), 1).otherwise(0).alias("n")))).alias("t"))
    tables = tables.select("split", "t.check", F.col("t.n").cast("long").alias("n"),
                           F.array().cast("array<bigint>").alias("first_five"))
    out = rec.unionByName(tables)
    return out.withColumn("valid", F.max(F.col("n")).over(Window.partitionBy("split")) == 0)


def stratified_images(images: DataFrame, annotations: DataFrame, split: str = "train",
                      ratio: float = 0.1, seed: int = 42) -> DataFrame:
    """Class-stratified image draw: per category, exactly max(1, floor(pool*ratio)) pool images.

    The pool of a category is the distinct images of the split holding it.
    Images are ranked within each pool by a seeded hash, with distributed row
    numbers so a large pool is not ranked in one task; the draws are unioned.
    """
    imgs = images.where(F.col("split") == split).select(F.col("id").alias("image_id")).distinct()
    pools = (annotations.where(F.col("split") == split).select("category_id", "image_id").distinct()
             .join(imgs, "image_id", "left_semi"))
    sizes = pools.groupBy("category_id").agg(F.count(F.lit(1)).alias("_pool"))
    quota = F.greatest(F.lit(1), F.floor(F.col("_pool").cast("double") * F.lit(float(ratio)))).cast("long")
    keyed = pools.withColumn("_h", F.xxhash64(F.lit(seed), "category_id", "image_id"))
    ranked = row_numbers(keyed, ["category_id"], ["_h", "image_id"], out="_rank")
    drawn = ranked.join(F.broadcast(sizes.withColumn("_quota", quota)), "category_id") \
                  .where(F.col("_rank") <= F.col("_quota"))
    return drawn.select(F.lit(split).alias("split"), F.col("image_id").alias("id")).distinct()


def subset_images(images: DataFrame, drawn: DataFrame, split: str = "train") -> DataFrame:
    """The subset's image rows: the drawn images of ``split`` and every image of other splits."""
    picked = images.join(drawn, ["split", "id"], "left_semi")
    return picked.unionByName(images.where(F.col("split") != split))


def subset_drift(images: DataFrame, annotations: DataFrame, categories: DataFrame, drawn: DataFrame,
                 split: str = "train") -> DataFrame:
    """Class shares of the subset against the full split, with the largest gap graded."""
    full = annotations.where(F.col("split") == split).select("category_id", "image_id")
    sub = full.join(drawn.select(F.col("id").alias("image_id")), "image_id", "left_semi")
    cf = full.groupBy("category_id").agg(F.count(F.lit(1)).alias("_f"))
    cs = sub.groupBy("category_id").agg(F.count(F.lit(1)).alias("_s"))
    totals = (full.agg(F.count(F.lit(1)).alias("_tf"))
              .crossJoin(sub.agg(F.count(F.lit(1)).alias("_ts")))
              .crossJoin(images.where(F.col("split") == split).agg(F.count(F.lit(1)).alias("_ti")))
              .crossJoin(drawn.agg(F.count(F.lit(1)).alias("_di"))))
    cats = categories.select(F.col("id").alias("category_id"))
    j = cats.join(cf, "category_id", "left").join(cs, "category_id", "left").crossJoin(F.broadcast(totals))
    one = F.lit(1)
    j = j.select(
        "category_id",
        (100.0 * F.coalesce("_f", F.lit(0)) / F.greatest("_tf", one)).alias("share_full"),
        (100.0 * F.coalesce("_s", F.lit(0)) / F.greatest("_ts", one)).alias("share_subset"),
        (100.0 * F.col("_di") / F.greatest("_ti", one)).alias("pct_images"),
        (100.0 * F.col("_ts") / F.greatest("_tf", one)).alias("pct_boxes"))
    j = j.withColumn("gap", F.abs(F.col("share_subset") - F.col("share_full")))
    j = j.withColumn("max_gap", F.max("gap").over(Window.partitionBy()))
    grade = F.when(F.col("max_gap") < 5, "excellent").when(F.col("max_gap") < 10, "good").otherwise("different")
    return j.select("category_id", "share_full", "share_subset", "gap", "pct_images", "pct_boxes", "max_gap",
                    grade.alias("grade"))
