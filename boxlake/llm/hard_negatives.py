"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors are compared with all rows in tiles of whole numbers, multiplied by
Strassen's recursion, so scores are exact. Anchors are taken in waves of at
most ``WAVE`` rows: a wave travels to the tasks, the table itself is never
shuffled. Each task keeps one heap of best rows per anchor, or per anchor and
positive, and Spark merges the tasks' heaps. A first scan finds the positives,
whose scores bound the windows that a second scan fills with negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxlake.llm.stages import arrow_stage, written

#: Anchors that travel to the tasks at a time.
WAVE = 32_768
#: Rows of a tile on the anchors' and on the candidates' side.
TILE = (512, 2048)
#: Sides up to which blocks are multiplied directly.
LEAF = 32
#: Scaled components are held within this bound, so that sums of 4,096 products fit 64 bits.
MOST = 1 << 25
NONE = np.iinfo(np.int64).min


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two blocks, in floating point where every partial sum is a whole number below 2**53."""
    most = max(int(np.abs(a).max(initial=0)), 1) * max(int(np.abs(b).max(initial=0)), 1) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < 1 << 53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The exact product of two matrices of 64-bit integers by seven half-sized products per level.

    Odd sides are padded with zeros. A level is added while all three sides exceed ``leaf``.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= leaf:
        return _direct(a, b)
    if n % 2 or k % 2 or m % 2:
        return strassen(np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2))), leaf)[:n, :m]
    n, k, m = n // 2, k // 2, m // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    p = [strassen(x, y, leaf) for x, y in (
        (a11 + a22, b11 + b22), (a21 + a22, b11), (a11, b12 - b22), (a22, b21 - b11), (a11 + a12, b22),
        (a21 - a11, b11 + b12), (a12 - a22, b21 + b22))]
    out = np.empty((2 * n, 2 * m), np.int64)
    out[:n, :m] = p[0] + p[3] - p[4] + p[6]
    out[:n, m:] = p[2] + p[4]
    out[n:, :m] = p[1] + p[3]
    out[n:, m:] = p[0] - p[1] + p[2] + p[5]
    return out


@dataclass
class Rows:
    """Ids, labels and whole-number vectors of rows, in order of their ids."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def part(self, at) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at])


def scaled_rows(batch: pa.RecordBatch, scale: int) -> Rows:
    """The usable rows of a batch (id, label, vector): floor(scale * x) for each component x."""
    vectors = batch.column("vector")
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    counts = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    table = np.zeros((len(counts), counts.max(initial=0)))
    table[row, place] = values
    usable = np.flatnonzero(np.isfinite(table).all(1) & vectors.is_valid().to_numpy(zero_copy_only=False))
    ids, labels = (batch.column(c).to_numpy(zero_copy_only=False)[usable].astype(np.int64) for c in ("id", "label"))
    order = np.argsort(ids, kind="stable")
    return Rows(ids[order], labels[order],
                np.clip(np.floor(scale * table[usable[order]]), -MOST, MOST).astype(np.int64))


class Heaps:
    """The first ``size`` (score, id) of each slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.scores, self.ids = np.full((slots, size), NONE), np.full((slots, size), NONE)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile (one row per slot, one column per id) into the heaps; NONE marks entries that don't count."""
        least = self.scores[slots, -1]
        if scores.shape[1] > self.size:
            least = np.maximum(least, np.partition(scores, -self.size, axis=1)[:, -self.size])
        row, column = np.nonzero((scores >= least[:, None]) & (scores != NONE))
        if not len(row):
            return
        touched, row = np.unique(row, return_inverse=True)
        held = slots[touched]
        row = np.concatenate([np.repeat(np.arange(len(held)), self.size), row])
        new = np.concatenate([self.scores[held].ravel(), scores[touched[row[len(held) * self.size:]], column]])
        own = np.concatenate([self.ids[held].ravel(), ids[column]])
        order = np.lexsort((own, ~new, row))  # ~x falls as x grows, for every 64-bit integer
        rank = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        order, rank = order[rank < self.size], rank[rank < self.size]
        self.scores[held[row[order]], rank], self.ids[held[row[order]], rank] = new[order], own[order]

    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, score and id of every entry held."""
        slot, rank = np.nonzero(self.scores != NONE)
        return slot, self.scores[slot, rank], self.ids[slot, rank]


def _tiles(anchors: Rows, batches, scale: int, same_label: bool):
    """Scores of each tile of anchors (their positions) and candidates, NONE where the pair doesn't count."""
    width = anchors.vectors.shape[1]
    for batch in batches:
        rows = scaled_rows(batch, scale)
        shared = min(width, rows.vectors.shape[1])
        for low in range(0, len(rows.ids), TILE[1]):
            others = rows.part(slice(low, low + TILE[1]))
            for first in range(0, len(anchors.ids), TILE[0]):
                at = np.arange(first, min(first + TILE[0], len(anchors.ids)))
                if same_label:  # anchors are in order of their labels, so few tiles hold a given label
                    at = at[np.isin(anchors.labels[at], others.labels)]
                    own = others.part(np.isin(others.labels, anchors.labels[at]))
                else:
                    own = others
                if not len(at) or not len(own.ids):
                    continue
                scores = strassen(anchors.vectors[at, :shared], own.vectors[:, :shared].T)
                alike = anchors.labels[at][:, None] == own.labels
                scores[(alike != same_label) | (anchors.ids[at][:, None] == own.ids)] = NONE
                yield at, scores, own.ids


def _found(slot: np.ndarray, score: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64)), pa.array(score), pa.array(row)],
                                      ["slot", "score", "row"])


def _merged(found: DataFrame, size: int) -> DataFrame:
    """The first ``size`` entries of each slot over all tasks, ranked from 1."""
    order = Window.partitionBy("slot").orderBy(F.col("score").desc(), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _wave(rows: DataFrame, anchors: Rows, scale: int, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """Hard negatives of one wave of anchors."""
    def best(batches):
        heaps = Heaps(len(anchors.ids), positives)
        for at, scores, ids in _tiles(anchors, batches, scale, True):
            heaps.add(at, scores, ids)
        yield _found(*heaps.table())

    kind = "slot bigint, score bigint, row bigint"
    # One row per anchor and positive of the wave: a bounded number.
    found = _merged(arrow_stage(rows, best, kind), positives).toPandas()
    slot, rank = found["slot"].to_numpy(np.int64), found["rank"].to_numpy(np.int64) - 1
    top, partner = np.full((2, len(anchors.ids), positives), NONE)
    top[slot, rank], partner[slot, rank] = found["score"], found["row"]
    # 100 * x >= least_percent * top, without products beyond 64 bits; no window where there is no positive.
    whole, part = np.divmod(top, 100)
    bottom = np.where(top == NONE, 0, whole * least_percent - (-part * least_percent) // 100)

    def window(batches):
        heaps = Heaps(top.size, negatives)
        for at, scores, ids in _tiles(anchors, batches, scale, False):
            for j in range(positives):
                inside = (scores >= bottom[at, j][:, None]) & (scores <= top[at, j][:, None])
                heaps.add(at * positives + j, np.where(inside, scores, NONE), ids)
        yield _found(*heaps.table())

    pairs = rows.sparkSession.createDataFrame(pa.table({
        "slot": pa.array(slot * positives + rank), "anchor_id": pa.array(anchors.ids[slot]),
        "positive_id": pa.array(partner[slot, rank]), "positive_score": pa.array(top[slot, rank])}))
    return _merged(arrow_stage(rows, window, kind), negatives).join(F.broadcast(pairs), "slot").select(
        "anchor_id", "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine_hard_negatives(table: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, wave: int = WAVE) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives`` of others.

    A row's score is the inner product of its vector with the anchor's, each
    component x being floor(scale * x). A negative scores at most as high as
    the positive and at least ``least_percent`` percent of it; a negative
    positive score thus leaves no window. Higher scores come first, then
    smaller ids. Result: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, without rows where nothing is found.

    Rows with a null id, label, vector or component, or an infinite or NaN
    component, take no part. Shorter vectors count as ending in zeros, scaled
    components beyond 2**25 as that bound. Rows with an anchor's id never pair
    with it; of anchors with one id, the smallest label and vector count. Other
    repeated rows each take a place of their own. Other columns are ignored.
    """
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null")
    usable = "not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    anchors = written(rows.where("anchor").where(usable).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r"))
                      .select("id", "r.*"), "anchors")
    rows = rows.drop("anchor")
    waves = max(1, -(-anchors.count() // wave))
    parts = []
    for i in range(waves):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == i).toArrow().combine_chunks()
        own = scaled_rows(own.to_batches()[0] if own.num_rows else pa.RecordBatch.from_pylist([], own.schema), scale)
        found = _wave(rows, own.part(np.lexsort((own.ids, own.labels))), scale, positives, negatives, least_percent)
        parts.append(found if waves == 1 else written(found, "hard-negatives"))
    return reduce(DataFrame.unionByName, parts)
