"""Ordering helpers with very many buckets, and tables with an unusual split or model."""

import pytest
from pyspark.sql import functions as F

from boxlake.functions import ordering
from boxlake.operators import inference, profile
from boxlake.sources.tables import FRAMES


@pytest.fixture()
def split_groups(monkeypatch):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 10)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(6000).select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.col("id") % 3).alias("g"),
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("k"), "id", (F.col("id") % 7).alias("v")).where("g is not null")


def test_row_numbers_with_4000_buckets(rows, split_groups):
    got = ordering.row_numbers(rows, ["g"], ["k", "id"], num_partitions=4000).toPandas()
    want = got.sort_values(["g", "k", "id"])
    assert (want.groupby("g").cumcount() + 1 == want["row"]).all()


def test_running_sums_with_4000_buckets(rows, split_groups):
    got = ordering.running_sums(rows, ["g"], ["k", "id"], ["v"], num_partitions=4000).toPandas()
    want = got.sort_values(["g", "k", "id"])
    assert (want.groupby("g")["v"].cumsum() - want["v"] == want["before_v"]).all()


def test_frame_records_keep_every_split(spark):
    frames = spark.createDataFrame([("a.jpg", "holdout", 0, None, None, None)], FRAMES)
    assert profile.frame_records(frames).count() == 1
    with pytest.raises(ValueError):
        profile.frame_records(frames, ["train"])


def test_summary_lists_models_without_results(spark):
    results = spark.createDataFrame([("one",)], "model string")
    models = spark.createDataFrame([("one",), ("two",), ("two",)], "model string")
    files = spark.createDataFrame([("/s/coco/test/a.jpg",)], "path string")
    got = {r["model"]: r["n_detections"] for r in inference.prediction_summary(results, files, models).collect()}
    assert got == {"one": 1, "two": 0}


def test_small_groups_are_summed_without_a_join(rows):
    summed = ordering.running_sums(rows, ["g"], ["k", "id"], ["v"])
    assert "Join" not in summed._jdf.queryExecution().optimizedPlan().toString()
