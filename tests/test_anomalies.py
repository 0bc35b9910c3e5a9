"""Isolation-forest laws on made-up boxes with planted outliers, and the report's structure."""

import numpy as np
from pyspark.sql import functions as F

from boxlake.operators import anomalies as A
from boxlake.operators.profile import flatten_boxes
from boxlake.sources.tables import FRAMES


def made_up_frames(spark, n_frames=300, seed=1):
    """Made-up frame labels: ordinary cars and people, plus one giant car far off to the side."""
    rng = np.random.default_rng(seed)
    rows = []
    for f in range(n_frames):
        labels = []
        for k in range(int(rng.integers(1, 4))):
            cat = "car" if rng.random() < 0.7 else "person"
            x, y = float(rng.normal(600, 60)), float(rng.normal(380, 30))
            w, h = float(rng.uniform(30, 60)), float(rng.uniform(30, 60))
            labels.append((k, cat, None, False, (x, y, x + w, y + h), None))
        if f == 7:
            labels.append((99, "car", None, False, (5.0, 5.0, 1275.0, 30.0), None))
        rows.append((f"f{f}.jpg", "train", f, 10000, {"weather": "clear"}, labels))
    return spark.createDataFrame(rows, FRAMES)


def test_forest_scores_and_flags(spark):
    boxes = flatten_boxes(made_up_frames(spark)).persist()
    scores = A.forest_scores(boxes).toPandas()
    assert ((scores.score > 0) & (scores.score < 1)).all()
    flagged = A.isolation_outliers(boxes).toPandas()
    sizes = boxes.groupBy("category_name").count().toPandas().set_index("category_name")["count"]
    for cls, n in sizes.items():
        k = (flagged.category_name == cls).sum()
        assert k <= 0.05 * n + 1
        if n >= 100:
            assert k >= 0.03 * n
    planted = flagged[(flagged.category_name == "car") & (flagged.frame_pos == 7)]
    assert len(planted) == 1
    again = A.isolation_outliers(boxes).toPandas()
    key = ["split", "frame_pos", "label_pos"]
    assert sorted(map(tuple, flagged[key].values)) == sorted(map(tuple, again[key].values))


def test_statistical_outliers_are_flagged_boxes(spark):
    boxes = flatten_boxes(made_up_frames(spark, seed=2)).persist()
    stats = A.statistical_outliers(boxes).toPandas()
    iqr = A.iqr_outliers(boxes).select("category_name", "split", "frame_pos", "label_pos")
    iso = A.isolation_outliers(boxes).select("category_name", "split", "frame_pos", "label_pos")
    either = {tuple(r) for r in iqr.union(iso).collect()}
    assert all((r.category_name, r.split, r.frame_pos, r.label_pos) in either for r in stats.itertuples())
    for cls, part in stats.groupby("category_name"):
        n = sum(1 for e in either if e[0] == cls)
        assert len(part) == min(9, n)
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))


def test_report_has_all_flag_types(spark):
    boxes = flatten_boxes(made_up_frames(spark, seed=3)).persist()
    report = A.anomaly_report(boxes)
    types = {r[0] for r in report.select("flag_type").distinct().collect()}
    assert {"largest", "smallest", "tallest", "widest", "outlier", "crowded"} <= types
    totals = report.groupBy("category_name").agg(F.max("total_annotations").alias("t")).toPandas()
    counts = boxes.groupBy("category_name").count().toPandas()
    assert totals.merge(counts, on="category_name").eval("t == count").all()


def test_laws_on_tables(spark, data_root):
    import os

    from boxlake.plans import profiling

    root = os.path.join(data_root, "sf0.01")
    boxes = profiling.shared_boxes(spark, root)
    sizes = boxes.groupBy("category_name").count().toPandas().set_index("category_name")["count"]
    scores = A.forest_scores(boxes).toPandas()
    assert ((scores.score > 0) & (scores.score < 1)).all()
    flagged = A.isolation_outliers(boxes).toPandas()
    for cls, n in sizes.items():
        k = int((flagged.category_name == cls).sum())
        if n < 10:
            assert k == 0
            continue
        cls_scores = scores[scores.category_name == cls].score.to_numpy()
        assert k == int((cls_scores > np.quantile(cls_scores, 0.95)).sum())
        assert k <= n - 1 - int(np.floor(0.95 * (n - 1)))
        if n >= 100:
            assert k >= 0.03 * n
    stats = profiling.statistical_outliers(spark, root).toPandas()
    iqr = A.iqr_outliers(boxes).select("category_name", "split", "frame_pos", "label_pos")
    iso = A.isolation_outliers(boxes).select("category_name", "split", "frame_pos", "label_pos")
    either = {tuple(r) for r in iqr.union(iso).collect()}
    for cls, part in stats.groupby("category_name"):
        assert all((cls, r.split, r.frame_pos, r.label_pos) in either for r in part.itertuples())
        assert len(part) == min(9, sum(1 for e in either if e[0] == cls))


def test_boxes_are_scored_once(spark, capsys):
    """The cut and the flags read the same stored scores."""
    A.isolation_outliers(flatten_boxes(made_up_frames(spark, 40))).explain()
    assert "InMemoryTableScan" in capsys.readouterr().out
