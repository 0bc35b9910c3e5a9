"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_label(labels: DataFrame, id_col: str, label: str) -> DataFrame:
    """One 0/1 label per id; rows without id or label are left out, and of several labels the largest counts."""
    return (labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
            .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))


def fold(column: str | F.Column, folds: int) -> F.Column:
    """A stable fold number of an id: crc32 of its decimal text modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds)), F.lit(-1))


#: Up to so many labels travel to all tasks; more are joined by a shuffle of the rows.
BROADCAST_LABELS = 200_000


def with_labels(rows: DataFrame, labels: DataFrame, number: float) -> DataFrame:
    """Join about ``number`` labels to their rows; whole texts are shuffled only if these are very many."""
    return rows.join(F.broadcast(labels) if number <= BROADCAST_LABELS else labels, "id")


def training_sample(rows: DataFrame, labels: DataFrame, bound: int, per_label: bool = False) -> pd.DataFrame:
    """The first ``bound`` labelled rows in a fixed pseudo-random order of their ids.

    ``rows`` has a column ``id``. With ``per_label``, each label gets half of the
    bound. Only labels from the start of that order are joined; if too few of
    them have rows, more are taken. So what reaches the driver stays near the
    bound, however many partitions and labels there are.
    """
    if per_label:
        return pd.concat([training_sample(rows, labels.where(F.col("label") == x), bound // 2) for x in (0, 1)],
                         ignore_index=True)
    order = F.xxhash64(F.lit(17), "id")
    number = labels.count()
    share = 4 * bound / max(number, 1)
    while True:
        early = labels if share >= 1 else labels.where(order < int(share * 2 ** 64) - 2 ** 63)
        sample = with_labels(rows, early, min(share, 1) * number).orderBy(order, "id").limit(bound).toPandas()
        if share >= 1 or len(sample) == bound:
            return sample
        share *= 4
