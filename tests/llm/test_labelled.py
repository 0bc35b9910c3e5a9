"""The training sample equals sorting every labelled row, also where few labels have rows."""

from pyspark.sql import functions as F

from boxlake.llm.labelled import training_sample, with_labels


def test_training_sample_takes_the_first_rows_of_the_order(spark):
    labels = spark.range(6000).select("id", (F.col("id") % 7 == 0).cast("int").alias("label"))
    order = F.xxhash64(F.lit(17), "id")
    for rows in (spark.range(6000), spark.range(0, 6000, 40), spark.range(0)):
        every = rows.join(labels, "id").orderBy(order, "id").toPandas()
        assert training_sample(rows, labels, 50)["id"].tolist() == every["id"].tolist()[:50]
        halves = training_sample(rows, labels, 50, per_label=True)
        for label in (0, 1):
            wanted = every["id"][every["label"] == label].tolist()[:25]
            assert halves["id"][halves["label"] == label].tolist() == wanted
    assert training_sample(spark.range(10), labels.limit(0), 50).empty


def test_few_labels_do_not_shuffle_the_texts(spark, capsys):
    labels = spark.range(6000).groupBy("id").count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the labels' size were unknown
    try:
        with_labels(spark.range(100), labels, 6000).explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        with_labels(spark.range(100), labels, 6_000_000).explain()
        assert "SortMergeJoin" in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
