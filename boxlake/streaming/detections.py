"""Streaming jobs over raw detector output as it arrives.

Both jobs read a folder of Parquet files with an explicit schema and keep
their progress and state under a checkpoint folder, so a stopped job resumes
where it left off. Sinks are written by ``foreachBatch`` into one folder per
micro-batch id, overwritten if the batch is replayed after a failure, which
makes every write idempotent: a restart neither loses nor repeats rows.

* Both jobs drop exact repeats across the whole stream without keeping
  rows in memory: every micro-batch checks its rows against a table of the
  rows already seen, partitioned by day, and reads only the days it
  touches. A row is accepted however late it arrives.
* A micro-batch may be empty, the first one too: every table is read with its
  schema, so it may have no files yet.
* ``start_class_counts`` writes, per micro-batch, the counts of its new rows
  per model, hour and class; the table's value is the sum over batches.
* ``start_detection_ingest`` resolves image ids and classes of the new rows
  by joins with the static image and class-map tables, appends usable rows
  to the results and rows with an unknown file or an unmapped class to a
  quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from boxlake.operators import inference as I
from boxlake.sources.tables import DETECTIONS

COUNT_KEYS = ["model", "window_start", "class_id"]

SEEN = T.StructType([*DETECTIONS, T.StructField("day", T.LongType()), T.StructField("batch", T.LongType())])
COUNTS = "model string, window_start timestamp, class_id int, n bigint, n_confident bigint, batch bigint"
RESOLVED = T.StructType([*DETECTIONS, T.StructField("image_id", T.LongType()), T.StructField("category_id", T.IntegerType())])


def read_detection_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """The raw detection files of ``source`` as a stream, oldest files first; None takes all new files at once."""
    reader = spark.readStream.schema(DETECTIONS)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch=<id>``, replacing that batch's earlier attempt."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch").parquet(path))


def new_distinct_rows(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Rows of this micro-batch that no earlier micro-batch delivered, however late they arrive.

    Seen rows are kept in a table partitioned by the day of ``emitted_at`` (days since 1970 in UTC)
    and by batch id, so a batch reads only the days it touches and only
    batches before it; a replayed batch rewrites its own partitions. The
    new rows are written there before they are returned.
    """
    spark = batch.sparkSession
    rows = batch.select(*I.RAW_COLS).dropDuplicates().withColumn(
        "day", F.floor(F.unix_seconds("emitted_at") / 86400)).persist()
    days = [r[0] for r in rows.select("day").distinct().collect()]
    new = rows
    if days and _exists(spark, seen_path):
        seen = (spark.read.schema(SEEN).parquet(seen_path).where(F.col("day").isin(days) & (F.col("batch") < batch_id))
                .select(*I.RAW_COLS))
        new = rows.join(seen, I.RAW_COLS, "left_anti")
    # A day's rows are brought together first: otherwise every task writes a file for every day.
    _write_batch(new.hint("rebalance", F.col("day")), seen_path, batch_id, ("day",))
    rows.unpersist()
    return spark.read.schema(SEEN).parquet(seen_path).where(F.col("batch") == batch_id).select(*I.RAW_COLS)


def start_class_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, min_conf: float = 0.25,
                       available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the hourly count job: each micro-batch adds the counts of its new distinct rows."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = new_distinct_rows(batch, f"{sink}/seen", batch_id)
        deltas = new.groupBy("model", F.timestamp_seconds(F.floor(F.unix_seconds("emitted_at") / 3600) * 3600).alias("window_start"), "class_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("confidence") >= min_conf).alias("n_confident"))
        _write_batch(deltas, f"{sink}/deltas", batch_id)

    writer = read_detection_stream(spark, source, files_per_batch).writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def class_counts_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly counts: the sum of every micro-batch's counts of new rows."""
    deltas = spark.read.schema(COUNTS).parquet(f"{sink}/deltas")
    return deltas.groupBy(*COUNT_KEYS).agg(F.sum("n").cast("long").alias("n"),
                                           F.sum("n_confident").cast("long").alias("n_confident"))


def start_detection_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, images: DataFrame,
                           class_map: DataFrame, split: str = "test", min_conf: float = 0.25,
                           available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the ingest job writing accepted rows to ``sink/results`` and rejects to ``sink/quarantine``."""
    ids = I.image_ids(images, split)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = new_distinct_rows(batch, f"{sink}/seen", batch_id)
        resolved = I.map_classes(new.join(ids, "file_name", "left"), class_map)
        reason = (F.when(F.col("image_id").isNull(), F.lit("unknown_file"))
                  .when(F.col("category_id").isNull(), F.lit("unmapped_class")))
        resolved = resolved.withColumn("reason", reason).persist()
        accepted = F.col("image_id").isNotNull() & (F.col("confidence") >= min_conf)
        _write_batch(resolved.where(accepted).drop("reason"), f"{sink}/results", batch_id)
        _write_batch(resolved.where(F.col("reason").isNotNull()), f"{sink}/quarantine", batch_id)
        resolved.unpersist()

    writer = read_detection_stream(spark, source, files_per_batch).writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_results(spark: SparkSession, sink: str, max_det: int = 300) -> DataFrame:
    """COCO result rows of everything ingested so far: the per-image cap, then mapped classes only.

    Accepted rows keep unmapped classes until the cap is applied, so the
    most-confident cut per image is the same as in batch normalisation.
    """
    accepted = spark.read.schema(RESOLVED).parquet(f"{sink}/results")
    capped = I.cap_per_image(accepted, max_det).where(F.col("category_id").isNotNull())
    return I.to_coco_results(capped)


def quarantined(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(T.StructType([*RESOLVED, T.StructField("reason", T.StringType())])).parquet(f"{sink}/quarantine")
