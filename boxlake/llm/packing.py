"""Packing of documents into training sequences by conflict-constrained best fit.

Pieces go, longest first, into the open sequence that they fill best. No
sequence holds two documents of one source or of one cluster of duplicates, so
a model never sees near-equal or one-sided neighbours in a context.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm.near_duplicates import near_duplicate_groups
from boxlake.llm.stages import documents_table, written
from boxlake.session import ship_package

CAPACITY = 8192
#: Pieces packed together in one task.
GROUP_PIECES = 4096


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each piece; pieces come longest first and sources and clusters are small integers.

    Open bins are kept by the room left in them, each with bitmaps of the
    sources and clusters in it. From the first bin with enough room the search
    goes on to roomier ones until neither bitmap meets the piece's bit. A
    negative source or cluster conflicts with nothing.
    """
    rooms: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        own, twin = (1 << source if source >= 0 else 0), (1 << cluster if cluster >= 0 else 0)
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & own or held[rooms[at][1]][1] & twin):
            at += 1
        if at < len(rooms):
            room, bin_ = rooms.pop(at)
        else:
            room, bin_ = capacity, len(held)
            held.append((0, 0))
        held[bin_] = (held[bin_][0] | own, held[bin_][1] | twin)
        placed.append((bin_, capacity - room))
        if room > length:
            insort(rooms, (room - length, bin_))
    return placed


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         cluster: F.Column | None = None, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
         length: F.Column | None = None) -> DataFrame:
    """Place every character of every document in a sequence of ``capacity`` characters.

    One row per piece: ``id, piece, begin, length`` (characters of the text),
    ``sequence`` and ``at`` (position there). Texts longer than a sequence are
    cut into full pieces and a rest. ``cluster`` names a document's group of
    duplicates; by default equal texts form one. With it and ``length``, the
    texts' characters, no text is needed. A null source or cluster
    conflicts with nothing. Null and empty texts give one piece of length 0 at
    the start of a sequence shared with others. Repeated rows are packed like
    any others, each in a sequence of its own. Pieces are dealt at random into
    groups of about ``group_pieces``, so hot sources spread evenly and each
    group fits one task; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(source_col).cast("string")).alias("source"),
                      F.col(source_col).isNull().alias("no_source"),
                      (F.xxhash64(text_col) if cluster is None else F.xxhash64(cluster)).alias("cluster"),
                      (F.col(text_col) if cluster is None else cluster).isNull().alias("no_cluster"),
                      F.coalesce(F.length(text_col) if length is None else length, F.lit(0)).cast("long").alias("n"))
    sized = written(own.withColumn("row", F.monotonically_increasing_id()), "document-lengths")
    pieces = sized.withColumn("piece", F.explode(F.expr(f"sequence(0L, greatest(0L, (n - 1) div {capacity}))")))
    total = sized.agg(F.sum(F.expr(f"1 + greatest(0L, (n - 1) div {capacity})"))).first()[0] or 0
    groups = total // group_pieces + 1
    dealt = pieces.select(
        "id", "piece", (F.col("piece") * capacity).alias("begin"),
        F.expr(f"least({capacity}L, n - piece * {capacity}L)").alias("length"),
        F.when(~F.col("no_source"), F.col("source")).alias("source"),
        F.when(~F.col("no_cluster"), F.col("cluster")).alias("cluster"), "row",
        F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("group"))
    kind = own.schema["id"].dataType.simpleString()

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row", "piece"], ascending=[False, True, True], ignore_index=True)
        placed = best_fit(group["length"].tolist(), pd.factorize(group["source"])[0].tolist(),
                          pd.factorize(group["cluster"])[0].tolist(), capacity)
        group["sequence"] = [f"{g}-{bin_}" for g, (bin_, _) in zip(group["group"], placed, strict=True)]
        group["at"] = [at for _, at in placed]
        return group[["id", "piece", "begin", "length", "sequence", "at"]]

    return dealt.groupBy("group").applyInPandas(
        place, f"id {kind}, piece bigint, begin bigint, length bigint, sequence string, at bigint")


def pack_apart(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               capacity: int = CAPACITY) -> DataFrame:
    """Like ``pack``, but near duplicates also form a cluster, so none share a sequence.

    What packing needs of a row goes through the grouping in place of its id, so
    repeated ids stay apart. Texts without words are near no other; equal ones form a cluster.
    """
    text = F.col(text_col)
    wordless = F.when(~F.rlike(text, F.lit(r"[^\x00-/:-@\[-`{-\x7f]")), F.xxhash64(text))
    about = F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.length(text).alias("n"),
                     text.isNull().alias("no_text"), wordless.alias("wordless"))
    grouped = near_duplicate_groups(docs.select(about.alias("about"), text.alias("text")), "about", "text").select("id.*", "group")
    cluster = F.when(~F.col("no_text"), F.coalesce("wordless", "group"))
    return pack(grouped, "id", source_col="source", cluster=cluster, capacity=capacity, length=F.col("n"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which training sequence holds each piece of each document."""
    return pack_apart(documents_table(spark, root)).withColumnRenamed("id", "doc_id")
