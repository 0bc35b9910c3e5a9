"""Profiling jobs over the raw frame labels of a dataset folder.

``profile_boxes`` is the shared flat box table; every other job here is a
lazy plan over it, so one scan of the labels feeds all of them when the
table is persisted (see ``run_profile``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from boxlake.operators import anomalies as A
from boxlake.operators import profile as P
from boxlake.sources.tables import read_table


def profile_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Flat box table of every split's frame labels."""
    return P.flatten_boxes(read_table(spark, root, "frames"))


def shared_boxes(spark: SparkSession, root: str) -> DataFrame:
    """The box table persisted, for jobs that read it many times (each anomaly detector scans it).

    Decoding the nested labels once is far cheaper than once per detector;
    the cache spills to disk and is rebuilt from the labels if an executor
    is lost.
    """
    return profile_boxes(spark, root).persist(StorageLevel.MEMORY_AND_DISK)


def read_frames(spark: SparkSession, root: str, splits=None) -> DataFrame:
    """Frame records of every split, or of the requested ones, each of which must have records."""
    return P.frame_records(read_table(spark, root, "frames"), splits)


def profile_dataset(spark: SparkSession, root: str) -> DataFrame:
    return profile_boxes(spark, root).select(
        "split", "frame_pos", "label_pos", "image_id", "file_name", "category_name", "annotation_id",
        "bbox_x", "bbox_y", "bbox_w", "bbox_h", "area", "aspect_ratio", "center_x", "center_y",
        "norm_center_x", "norm_center_y")


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.dataset_summary(profile_boxes(spark, root))


def distinct_classes(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_classes(profile_boxes(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return P.class_distribution(profile_boxes(spark, root)).select(
        "category_name", "n_train", "n_val", "n_total", "ordinal")


def density_histograms(spark: SparkSession, root: str) -> DataFrame:
    return P.density_histograms(profile_boxes(spark, root))


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    return P.kernel_density(profile_boxes(spark, root))


def area_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return P.area_quartiles(profile_boxes(spark, root))


def approx_area_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_area_quartiles(profile_boxes(spark, root))


def class_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return P.class_cooccurrence(profile_boxes(spark, root))


def spatial_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return P.spatial_heatmap(profile_boxes(spark, root))


def instances_per_image(spark: SparkSession, root: str) -> DataFrame:
    return P.instances_per_image(profile_boxes(spark, root))


def detections_cdf(spark: SparkSession, root: str) -> DataFrame:
    return P.detections_cdf(profile_boxes(spark, root))


def filter_boxes(spark: SparkSession, root: str, split: str = "val", category: str = "car") -> DataFrame:
    return P.filter_boxes(profile_boxes(spark, root), split, category).select(
        "split", "frame_pos", "label_pos", "bbox_w", "bbox_h", "area")


def sample_per_class(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return P.sample_per_class(profile_boxes(spark, root), n, seed)


def run_profile(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write every profiling table (and the anomaly outputs) as Parquet under ``out_dir``.

    The box table is persisted once and released at the end, so the labels
    are decoded a single time for all outputs.
    """

    rt = read_table
    boxes = profile_boxes(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {
            "boxes": boxes,
            "dataset_summary": P.dataset_summary(boxes),
            "class_distribution": P.class_distribution(boxes),
            "density_histograms": P.density_histograms(boxes),
            "kernel_density": P.kernel_density(boxes),
            "area_quartiles": P.area_quartiles(boxes),
            "class_cooccurrence": P.class_cooccurrence(boxes),
            "spatial_heatmap": P.spatial_heatmap(boxes),
            "instances_per_image": P.instances_per_image(boxes),
            "detections_cdf": P.detections_cdf(boxes),
        }
        report = A.anomaly_report(boxes)
        tables["anomaly_report"] = report
        manifest = A.edge_case_manifest(report, boxes, rt(spark, root, "frames"), rt(spark, root, "image_files"))
        tables["edge_case_manifest"] = manifest
        tables["flagged_images_per_class"] = A.flagged_images_per_class(manifest)
        paths = {}
        for name, df in tables.items():
            path = f"{out_dir.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            paths[name] = path
        return paths
    finally:
        boxes.unpersist()


# Anomaly jobs: each reads the frame labels and flags boxes per class.

def extreme_boxes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return A.extreme_boxes(profile_boxes(spark, root), k)


def most_crowded_image(spark: SparkSession, root: str) -> DataFrame:
    return A.most_crowded_image(profile_boxes(spark, root))


def iqr_outliers(spark: SparkSession, root: str, m: float = 1.5) -> DataFrame:
    return A.iqr_outliers(profile_boxes(spark, root), m)


def position_outliers(spark: SparkSession, root: str, m: float = 1.5, k: int = 3) -> DataFrame:
    return A.position_outliers(profile_boxes(spark, root), m, k)


def isolation_outliers(spark: SparkSession, root: str, contamination: float = 0.05, seed: int = 42) -> DataFrame:
    return A.isolation_outliers(profile_boxes(spark, root), contamination, seed)


def statistical_outliers(spark: SparkSession, root: str, k: int = 3, seed: int = 42) -> DataFrame:
    return A.statistical_outliers(shared_boxes(spark, root), k, seed=seed)


def anomaly_report(spark: SparkSession, root: str, k: int = 3, seed: int = 42) -> DataFrame:
    return A.anomaly_report(shared_boxes(spark, root), k, seed)


def edge_case_manifest(spark: SparkSession, root: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Render manifest of every flagged frame; the report's boxes are persisted for the two uses."""
    boxes = shared_boxes(spark, root)
    report = A.anomaly_report(boxes, k, seed)
    return A.edge_case_manifest(report, boxes, read_table(spark, root, "frames"),
                                read_table(spark, root, "image_files"))


def scene_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Frames and boxes per split and scene attribute value, to judge which slices are large enough."""
    return P.scene_distribution(P.frame_records(read_table(spark, root, "frames")))
