"""Each query with reference SQL returns exactly the rows the SQL states, on regular and odd tables."""

import os

import pytest

from boxlake.plans import (evaluation, evaluation_sql, preparation, preparation_sql, profiling, profiling_sql,
                           scoring)
from tests.sqlcompare import duck, rows_equal

CASES = {
    "profile_dataset": (profiling.profile_dataset, profiling_sql.PROFILE_BOXES),
    "read_frames": (profiling.read_frames, profiling_sql.FRAME_RECORDS),
    "dataset_summary": (profiling.dataset_summary, profiling_sql.BOX_COUNTS_BY_SCOPE),
    "distinct_classes": (profiling.distinct_classes, profiling_sql.SORTED_CLASS_NAMES),
    "class_distribution": (profiling.class_distribution, profiling_sql.CLASS_COUNTS_BY_SPLIT),
    "spatial_heatmap": (profiling.spatial_heatmap, profiling_sql.CENTRE_GRID_COUNTS),
    "detections_cdf": (profiling.detections_cdf, profiling_sql.BOXES_PER_IMAGE_CDF),
    "filter_boxes": (profiling.filter_boxes, profiling_sql.VAL_CAR_BOXES),
    "extreme_boxes": (profiling.extreme_boxes, profiling_sql.EXTREME_BOXES_PER_CLASS),
    "most_crowded_image": (profiling.most_crowded_image, profiling_sql.CROWDED_IMAGE_BOXES),
    "area_quartiles": (profiling.area_quartiles, profiling_sql.LOG_AREA_QUARTILES),
    "iqr_outliers": (profiling.iqr_outliers, profiling_sql.IQR_FENCE_OUTLIERS),
    "position_outliers": (profiling.position_outliers, profiling_sql.POSITION_FENCE_OUTLIERS),
    "class_cooccurrence": (profiling.class_cooccurrence, profiling_sql.CLASS_PAIR_IMAGE_COUNTS),
    "scene_distribution": (profiling.scene_distribution, profiling_sql.SCENE_VALUE_COUNTS),
    "coco_split_inventory": (preparation.coco_split_inventory, preparation_sql.SPLIT_INVENTORY),
    "size_buckets": (preparation.size_buckets, preparation_sql.ANNOTATION_SIZE_LABELS),
    "attach_scene_attributes": (preparation.attach_scene_attributes, preparation_sql.VALID_IMAGE_SCENES),
    "resolve_asset_paths": (preparation.resolve_asset_paths, preparation_sql.IMAGE_FILE_PATHS),
    "ensure_splits": (preparation.ensure_splits, preparation_sql.SPLITS_NORMALISED),
    "class_image_coverage": (preparation.class_image_coverage, preparation_sql.CLASS_IMAGE_SHARES),
    "validate_dataset": (preparation.validate_dataset, preparation_sql.DATASET_CHECKS),
    "list_images": (preparation.list_images, preparation_sql.IMAGE_FILE_LISTING),
    "convert_frames_to_coco": (preparation.convert_frames_to_coco, preparation_sql.CONVERTED_ANNOTATIONS),
    "conversion_audit": (preparation.conversion_audit, preparation_sql.CONVERSION_COUNTS),
    "repair_coco_dataset": (preparation.repair_coco_dataset, preparation_sql.ANNOTATION_REPAIRS),
    "convert_frames_to_label_files": (preparation.convert_frames_to_label_files, preparation_sql.RELATIVE_LABELS),
    "audit_split_leakage": (preparation.audit_split_leakage, preparation_sql.LEAKED_IMAGE_COUNTS),
    "upsert_frame_labels": (preparation.upsert_frame_labels, preparation_sql.LATEST_FRAME_VERSIONS),
    "copy_selected_images": (preparation.copy_selected_images, preparation_sql.COPY_STATUS_COUNTS),
    "read_predictions": (evaluation.read_predictions, evaluation_sql.VALID_PREDICTIONS_NUMBERED),
    "pairwise_iou": (evaluation.pairwise_iou, evaluation_sql.OVERLAPPING_PAIRS),
    "gt_vs_pred_counts": (evaluation.gt_vs_pred_counts, evaluation_sql.GT_AND_PREDICTION_COUNTS),
    "size_distribution": (evaluation.size_distribution, evaluation_sql.SIZE_COUNTS_PER_CLASS),
    "normalize_detector_output": (scoring.normalize_detector_output, evaluation_sql.NORMALISED_DETECTIONS),
    "prediction_summary": (scoring.prediction_summary, evaluation_sql.SCORING_RUN_SUMMARY),
    "review_samples": (scoring.review_samples, evaluation_sql.REVIEW_SAMPLE_CAPTIONS),
    "enrich_review_samples": (scoring.enrich_review_samples, evaluation_sql.REVIEW_DOCUMENTS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(root, "frames.parquet")):
        root = os.path.join(os.path.dirname(data_root), folder)
    query, sql = CASES[name]
    rows_equal(query(spark, root), duck(root), sql)


def test_merge_is_idempotent(spark, data_root):
    from pyspark.sql import functions as F

    from boxlake.session import work_folder
    from boxlake.sources.tables import read_table

    root = os.path.join(data_root, "sf0.01")
    frames = read_table(spark, root, "frames")
    target = work_folder(spark, "merge-test")
    first = preparation.upsert_frames(spark, frames.where(F.col("split") == "train"), target)
    second = preparation.upsert_frames(spark, frames.where(F.col("split") == "val"), target)
    again = preparation.upsert_frames(spark, frames, target)
    assert second.exceptAll(again).count() == 0 and again.exceptAll(second).count() == 0
    assert first.count() < second.count()
