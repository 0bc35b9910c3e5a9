"""Skew-safe ordering primitives: row numbers, per-group top-n and exact quantiles.

A plain ``Window.partitionBy(group).orderBy(...)`` sends each group to one
task, so one dominant class or image would serialise the job. These helpers
split the work instead:

* ``row_numbers`` and ``running_sums`` split rows into key-range buckets, so
  a hot group spreads over many tasks, number or sum rows inside each bucket
  with a window, and add per-bucket offsets taken from a small table.
* ``top_n`` cuts each group in salted slices first, keeps the best ``n`` of
  every slice, then picks the final ``n`` from the survivors.
* ``exact_quantiles`` picks the order statistics it needs by row number and
  interpolates linearly between them, with no per-group buffer of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ColLike = str | Column

# Largest literal limit for which Catalyst inserts a partial (map-side) window
# group limit (spark.sql.optimizer.windowGroupLimitThreshold, default 1000).
GROUP_LIMIT_THRESHOLD = 1000


def _cols(cols: Sequence[_ColLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_key_buckets(df: DataFrame, keys: Sequence[_ColLike], num_buckets: int,
                     samples_per_bucket: int = 20, seed: int = 17, total: int | None = None) -> DataFrame:
    """Add ``_bucket``, a number in [0, num_buckets) that grows with the row's sort key.

    Bucket bounds are taken from a sorted sample of about
    ``samples_per_bucket * num_buckets`` keys (the only data brought to the
    driver), so every bucket holds a contiguous key range of similar size and
    a hot group is split over many buckets. The bounds travel as one broadcast
    array, in which each row finds its bucket by binary search, so the plan is
    the same for any number of buckets. The number is a pure function of the
    key, so every branch of a plan computes the same bucket for a row.
    """
    cols = _cols(keys)
    names = [f"_k{i}" for i in range(len(cols))]
    keyed = df.select(*[c.alias(n) for c, n in zip(cols, names)])
    total = keyed.count() if total is None else total
    sample = []
    if total and num_buckets > 1:
        sample = keyed.sample(False, min(1.0, samples_per_bucket * num_buckets / total), seed).orderBy(*names).collect()
    bounds = []
    for i in range(1, num_buckets) if sample else ():
        b = tuple(sample[min(len(sample) - 1, (i * len(sample)) // num_buckets)])
        if not bounds or b != bounds[-1]:
            bounds.append(b)
    if not bounds:
        return df.withColumn("_bucket", F.lit(0))
    table = df.sparkSession.createDataFrame(
        [(bounds,)], T.StructType([T.StructField("_bounds", T.ArrayType(keyed.schema))]))
    row = F.struct(*[c.alias(n) for c, n in zip(cols, names)])
    steps = F.array(*[F.lit(1 << i) for i in range(len(bounds).bit_length() - 1, -1, -1)])
    bucket = F.aggregate(steps, F.lit(0), lambda below, step: F.when(
        (below + step <= len(bounds)) & (row > F.get("_bounds", below + step - 1)), below + step).otherwise(below))
    return df.crossJoin(F.broadcast(table)).withColumn("_bucket", bucket).drop("_bounds")


# Largest group that a single task may order by itself (rows); bigger groups are split.
MAX_GROUP_ROWS = 5_000_000


def _group_sizes(df: DataFrame, group_cols: Sequence[str]) -> tuple[int, int]:
    """(largest group, total rows) in one aggregation job."""
    sizes = df.groupBy(*group_cols).count() if group_cols else df.groupBy().count()
    row = sizes.agg(F.max("count"), F.sum("count")).first()
    return int(row[0] or 0), int(row[1] or 0)


def _bucketed(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[_ColLike],
              num_partitions: int | None, max_group_rows: int | None = None) -> tuple[DataFrame, bool]:
    """``df`` with a ``_bucket`` column: 0 when every group fits one task, else key-range buckets; and which it is."""
    largest, total = _group_sizes(df, group_cols)
    if largest <= (MAX_GROUP_ROWS if max_group_rows is None else max_group_rows):
        return df.withColumn("_bucket", F.lit(0)), False
    n = _partitions(df, num_partitions)
    return with_key_buckets(df, [*group_cols, *order_cols], n, total=total).repartition(n, "_bucket"), True


def _bucket_offsets(per_bucket: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(*group_cols, "_bucket", *[
        F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols])


def row_numbers(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[_ColLike],
                out: str = "row", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based row number of each row within its group, in order.

    Rows are split into key-range buckets (see ``with_key_buckets``), numbered
    within (group, bucket) by a window, and shifted by the row counts of the
    group's earlier buckets, a table of at most groups x buckets rows.
    ``order_cols`` should make rows unique within a group.
    """
    b, _ = _bucketed(df, group_cols, order_cols, num_partitions)
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*_cols(order_cols))
    b = b.withColumn("_rn", F.row_number().over(w))
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = _bucket_offsets(counts, group_cols, ["_cnt"])
    return (b.join(offsets, [*group_cols, "_bucket"])
            .withColumn(out, (F.col("_rn") + F.col("_off__cnt")).cast("long"))
            .drop("_bucket", "_rn", "_off__cnt"))


def top_n(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[_ColLike],
          n: int | str, salt_cols: Sequence[str] | None = None, salts: int = 32,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in order and number them 1..n in ``rank_col``.

    ``n`` may be a column name holding a per-row limit. ``salt_cols`` (default:
    all columns) spread a group over ``salts`` slices before the final cut, so
    no task sees more than ``n * salts`` rows of one group in the last step.
    """
    order = _cols(order_cols)
    if isinstance(n, int) and n <= GROUP_LIMIT_THRESHOLD:
        # Catalyst plans a partial WindowGroupLimit before the shuffle, so each
        # map task forwards at most n rows per group: a hot group cannot pile up.
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
    limit = F.col(n) if isinstance(n, str) else F.lit(n)
    salt_src = _cols(salt_cols) if salt_cols else [F.col(c) for c in df.columns]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salts)))
    first = (salted.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
        .where(F.col("_rn") <= limit).drop("_rn", "_salt"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
            .where(F.col(rank_col) <= limit))


def _lerp(a: Column, b: Column, t: Column) -> Column:
    # Linear interpolation in the same two-sided form numpy uses.
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: dict[str, float], tie_cols: Sequence[str] = (),
                    with_count: str | None = None, max_in_memory: int = 2_000_000) -> DataFrame:
    """Quantiles with linear interpolation between order statistics, per group.

    Returns one row per group with a column per entry of ``probs``. The value
    at probability p is interpolated between the order statistics at
    ``floor((n-1) p)`` and ``ceil((n-1) p)``; null values are ignored.

    A first pass measures the largest group. When every group holds at most
    ``max_in_memory`` values the built-in exact ``percentile`` is used; beyond
    that, the order statistics are picked by distributed row numbers so that
    a hot group is spread over many tasks instead of one buffer.
    """
    vals = df.where(F.col(value_col).isNotNull()).select(*group_cols, *tie_cols, value_col)
    names = list(probs)
    largest = vals.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_in_memory:
        # Every group is small enough for the built-in exact percentile, whose
        # final merge holds one group's distinct values in one task.
        q = vals.groupBy(*group_cols).agg(
            F.percentile(value_col, [float(p) for p in probs.values()]).alias("_q"),
            F.count(F.lit(1)).alias("_n"))
        cols = [F.col("_q")[i].alias(name) for i, name in enumerate(names)]
        if with_count:
            cols.append(F.col("_n").alias(with_count))
        return q.select(*group_cols, *cols)
    counts = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    targets = counts.select(
        *group_cols, "_n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"),
                     (F.lit(float(p)) * (F.col("_n") - 1)).alias("h"))
            for name, p in probs.items()])).alias("_t"))
    targets = targets.select(
        *group_cols, "_n", F.col("_t.q").alias("_q"), F.col("_t.h").alias("_h"),
        (F.floor(F.col("_t.h")) + 1).cast("long").alias("_lo"),
        (F.ceil(F.col("_t.h")) + 1).cast("long").alias("_hi"))
    needed = targets.select(*group_cols, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("row"))
    ranked = row_numbers(vals, group_cols, [value_col, *tie_cols])
    picked = ranked.join(needed.distinct(), [*group_cols, "row"], "left_semi").select(*group_cols, "row", value_col)
    lo = picked.withColumnRenamed("row", "_lo").withColumnRenamed(value_col, "_a")
    hi = picked.withColumnRenamed("row", "_hi").withColumnRenamed(value_col, "_b")
    joined = (targets.join(lo, [*group_cols, "_lo"]).join(hi, [*group_cols, "_hi"])
              .withColumn("_v", _lerp(F.col("_a"), F.col("_b"), F.col("_h") - F.floor(F.col("_h")))))
    aggs = [F.first(F.when(F.col("_q") == name, F.col("_v")), ignorenulls=True).alias(name) for name in names]
    if with_count:
        aggs.append(F.first("_n").alias(with_count))
    return joined.groupBy(*group_cols).agg(*aggs)


def running_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                 value_cols: Sequence[str], prefix: str = "before_",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``{prefix}{v}``: the sum of ``v`` over the rows of the same group that come earlier in order.

    The sum is exclusive (the row itself is not counted) and ``order_cols``
    must order rows totally within a group. Rows without a group are left out.
    If a group is too large for one task, rows are split into key-range buckets
    (see ``with_key_buckets``), so that it is spread over many tasks; each
    bucket's running sums come from a window, and the totals of the group's
    earlier buckets (a table of at most groups x buckets rows) are added on.
    """
    group_cols, value_cols = list(group_cols), list(value_cols)
    for c in group_cols:
        df = df.where(F.col(c).isNotNull())
    b, split = _bucketed(df, group_cols, order_cols, num_partitions)
    w = (Window.partitionBy(*group_cols, "_bucket").orderBy(*_cols(order_cols))
         .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumns({f"_in_{v}": F.coalesce(F.sum(v).over(w), F.lit(0)) for v in value_cols})
    if not split:
        return b.select(*df.columns, *[F.col(f"_in_{v}").cast("long").alias(f"{prefix}{v}") for v in value_cols])
    totals = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(v) for v in value_cols])
    offsets = _bucket_offsets(totals, group_cols, value_cols)
    joined = b.join(offsets, [*group_cols, "_bucket"])
    return joined.select(*df.columns, *[
        (F.col(f"_off_{v}") + F.col(f"_in_{v}")).cast("long").alias(f"{prefix}{v}") for v in value_cols])
