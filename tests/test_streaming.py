"""The streaming jobs on files as they may arrive: one without rows first, then repeats and old rows."""

import datetime as dt
import tempfile

from boxlake.sources.tables import DETECTIONS
from boxlake.streaming import detections as S

HOUR = dt.datetime(2026, 5, 4, 7, tzinfo=dt.timezone.utc)
ROW = (1, "a.jpg", "m", 3, 1.0, 2.0, 5.0, 9.0, 0.5, HOUR + dt.timedelta(minutes=5))  # made up for the test
LATE = (*ROW[:8], 0.1, HOUR - dt.timedelta(days=40))


def arrive(spark, folder):
    for rows in ([], [ROW, ROW], [LATE, ROW]):
        spark.createDataFrame(rows, DETECTIONS).coalesce(1).write.mode("append").parquet(folder)
        yield rows


def test_counts_after_an_empty_file(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    for rows in arrive(spark, f"{run}/in"):
        S.start_class_counts(spark, f"{run}/in", f"{run}/out", f"{run}/state").awaitTermination()
        counts = S.class_counts_table(spark, f"{run}/out").collect()
        assert rows or not counts
    assert sorted((r["class_id"], r["n"], r["n_confident"]) for r in counts) == [(3, 1, 0), (3, 1, 1)]


def test_ingest_after_an_empty_file(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    images = spark.createDataFrame([(7, "a.jpg", "test")], "id bigint, file_name string, split string")
    classes = spark.createDataFrame([], "model_class_id int, category_id int")
    for rows in arrive(spark, f"{run}/in"):
        S.start_detection_ingest(spark, f"{run}/in", f"{run}/out", f"{run}/state", images, classes).awaitTermination()
        results = S.ingested_results(spark, f"{run}/out").collect()
        assert rows or not results
    assert [(r["image_id"], r["category_id"], r["score"]) for r in results] == [(7, 4, 0.5)]
    assert S.quarantined(spark, f"{run}/out").count() == 0
