"""Images dealt anew into splits, with all names of one picture in the same split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlake.functions.ordering import row_numbers, running_sums
from boxlake.operators.leakage import content_prints
from boxlake.session import work_folder

SHARES = {"train": 0.8, "valid": 0.1, "test": 0.1}


def _stored(df: DataFrame) -> DataFrame:
    folder = work_folder(df.sparkSession, "names")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_names(links: DataFrame) -> DataFrame:
    """``name, group_name`` of all names in links (``a, b``): the smallest name that links lead to.

    Every round draws a new random order and hangs each name on the first of its
    neighbours, which removes a steady share of the names still apart. Long
    chains therefore take no more than a few rounds.
    """
    links = _stored(links.where("a != b").distinct())
    held = links.select(F.col("a").alias("name")).union(links.select("b")).distinct().withColumn("at", F.col("name"))
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("draw"), F.col("b").alias("to")))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("draw"), F.col("a").alias("to"))
        moves = _stored(both.groupBy("a").agg(first.alias("first")).select("a", F.least("first", own)["to"].alias("to")))
        held = _stored(held.join(moves.withColumnRenamed("a", "at"), "at", "left").select(
            "name", F.coalesce("to", "at").alias("at")))
        links = _stored(links.join(moves, "a").select(F.col("to").alias("a"), "b").join(
            moves.select(F.col("a").alias("b"), F.col("to").alias("c")), "b").select("a", F.col("c").alias("b"))
            .where("a != b").distinct())
        turn += 1
    return held.join(held.groupBy("at").agg(F.min("name").alias("group_name")), "at").select("name", "group_name")


def picture_groups(frames: DataFrame, images: DataFrame, image_files: DataFrame) -> DataFrame:
    """``name, group_name`` of every image name; names whose files have equal content share a group."""
    sets = frames.select(F.concat(F.lit("frames/"), "split").alias("image_set"), "name").union(
        images.select(F.concat(F.lit("coco/"), "split"), "file_name")).distinct()
    prints = sets.join(content_prints(image_files), ["image_set", "name"]).select("print", "name").distinct()
    first = prints.groupBy("print").agg(F.min("name").alias("a"))
    groups = connected_names(prints.join(first, "print").select("a", F.col("name").alias("b")))
    return sets.select("name").distinct().join(groups, "name", "left").select(
        "name", F.coalesce("group_name", "name").alias("group_name"))


def deal(groups: DataFrame, seed: int = 42, shares: dict[str, float] | None = None) -> DataFrame:
    """Add ``new_split``: whole groups in random order fill one split after the other up to its share of the names."""
    shares = shares or SHARES
    sizes = groups.groupBy("group_name").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "draw", F.xxhash64("group_name", F.lit(seed)))
    placed = running_sums(sizes, [], ["draw", "group_name"], ["n"])
    total = groups.agg(F.count(F.lit(1)).alias("total"))
    names, split = list(shares), F.lit(list(shares)[-1])
    for i in reversed(range(len(names) - 1)):
        until = sum(shares[name] for name in names[:i + 1])
        split = F.when(F.col("before_n") < until * F.col("total"), names[i]).otherwise(split)
    placed = placed.crossJoin(F.broadcast(total)).select("group_name", split.alias("new_split"))
    return groups.join(placed, "group_name").select("name", "group_name", "new_split")


def dealt_tables(dealt: DataFrame, frames: DataFrame, images: DataFrame, annotations: DataFrame
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frames, images and annotations under their new split.

    Ids were unique within the old splits only, so images and annotations are
    numbered anew. Annotations without an image are left out.
    """
    to = dealt.select("name", "new_split")
    new_frames = frames.join(to, "name").withColumn("split", F.col("new_split")).select(*frames.columns)
    moved = row_numbers(images.join(to.withColumnRenamed("name", "file_name"), "file_name"), ["new_split"], ["split", "id"],
                        out="new_id")
    ids = moved.select("split", F.col("id").alias("image_id"), "new_split", "new_id")
    boxes = row_numbers(annotations.join(ids, ["split", "image_id"]), ["new_split"], ["split", "gt_pos"], out="new_pos")
    return (new_frames, moved.withColumns({"split": F.col("new_split"), "id": F.col("new_id")}).select(*images.columns),
            boxes.withColumns({"split": F.col("new_split"), "image_id": F.col("new_id"), "id": F.col("new_pos"),
                               "gt_pos": F.col("new_pos")}).select(*annotations.columns))


def class_shares(annotations: DataFrame) -> DataFrame:
    """``split, category_id, n, share`` of the boxes of each split."""
    counts = annotations.groupBy("split", "category_id").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("split").agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(totals), "split").select("split", "category_id", "n", (F.col("n") / F.col("total")).alias("share"))
