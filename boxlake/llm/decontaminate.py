"""Benchmark decontamination by winnowing.

Every text keeps the smallest k-gram hash of each run of consecutive k-grams.
Two texts that share ``window`` words therefore share a kept hash. Kept hashes
of documents and benchmark items are joined, and each hit is extended word by
word; only a shared run of ``window`` words or more counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm.similar_sets import may_hold, value_filter
from boxlake.llm.stages import arrow_stage, documents_table, small_side, written
from boxlake.llm.words import Words, lists, run_minima, words_of

WINDOW = 10
GRAM = 5
#: Benchmark fingerprints up to this many rows (about 200 bytes each) are broadcast; more are shuffled.
BROADCAST_PRINTS = 200_000


def kept_grams(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the winnowed k-grams: every minimum of each run of window - gram + 1 of them."""
    hashes, _ = words.grams(gram)
    at = run_minima(words, hashes, window, window - gram + 1)
    return at, hashes[at]


def surroundings(words: Words, at: np.ndarray, window: int, gram: int, beyond: int) -> pa.Array:
    """Hashes of all words that share a window with each k-gram, as bytes; ``beyond`` stands outside the text."""
    reach = window - gram
    where = at[:, None] + np.arange(-reach, gram + reach)
    text = np.searchsorted(words.first, at, "right") - 1
    inside = (where >= words.first[text][:, None]) & (where < words.first[text + 1][:, None])
    near = np.where(inside, words.hashes[np.where(inside, where, 0)], np.uint64(beyond))
    width = near.shape[1] * 8
    return pa.Array.from_buffers(pa.binary(), len(at), [
        None, pa.py_buffer((np.arange(len(at) + 1) * width).astype(np.int32)), pa.py_buffer(near.tobytes())])


def _prints(window: int, gram: int, lengths: list[int], item_side: bool, passes=None):
    """Fingerprints of each slice of texts: word position, hash, length of a short whole item, surroundings."""
    def find(words: Words):
        at, hashes = kept_grams(words, window, gram)
        parts = [(at, hashes, np.zeros(len(at), np.int32))]
        counts = words.counts()
        for n in lengths:
            if item_side:
                at = words.first[:-1][counts == n]
                hashes = words.grams(n)[0][at]
            else:
                hashes, whole = words.grams(n)
                at = np.flatnonzero(whole)
                hashes = hashes[at]
            parts.append((at, hashes, np.full(len(at), n, np.int32)))
        at, hashes, short = (np.concatenate(x) for x in zip(*parts, strict=True))
        if passes is not None:
            live = may_hold(passes, hashes)
            at, hashes, short = at[live], hashes[live], short[live]
        order = np.argsort(at, kind="stable")
        at, hashes, short = at[order], hashes[order], short[order]
        near = surroundings(words, at, window, gram, 1 if item_side else 0)
        text = np.searchsorted(words.first, at, "right") - 1
        marks = pa.StructArray.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(at - words.first[text], pa.int32()), pa.array(short), near],
            ["gram", "at", "short", "near"])
        return lists(np.searchsorted(at, words.first), marks)
    return find


MARKS = "array<struct<gram: bigint, at: int, short: int, near: binary>>"


def fingerprints(texts: DataFrame, window: int, gram: int, lengths: list[int], item_side: bool, passes=None
                 ) -> DataFrame:
    """Replace column ``text`` by its number of words and its fingerprints; column ``id`` passes through."""
    find = _prints(window, gram, lengths, item_side, passes)

    def run(batches):
        for batch in batches:
            for words in words_of(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.low, words.high - words.low), pa.array(words.counts()),
                     find(words)], ["id", "n_words", "marks"])

    return arrow_stage(texts, run, f"id {texts.schema['id'].dataType.simpleString()}, n_words bigint, marks {MARKS}")


def _extend(window: int, gram: int):
    """Keep candidate hits whose shared run of words spans a window, and give the run."""
    reach, width = window - gram, 2 * window - gram

    def run(batches):
        for batch in batches:
            short = batch.column("short").to_numpy()
            at = batch.column("at").to_numpy().astype(np.int64)
            mine, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, width)
                            for c in ("near", "item_near"))
            same = mine == theirs
            left = np.logical_and.accumulate(same[:, :reach][:, ::-1], axis=1).sum(1)
            right = np.logical_and.accumulate(same[:, reach + gram:], axis=1).sum(1)
            core = same[:, reach:reach + gram].all(1)
            hit = (short > 0) | (core & (left + gram + right >= window))
            begin = np.where(short > 0, at, at - left)[hit]
            end = np.where(short > 0, at + short, at + gram + right)[hit]
            keep = pa.array(hit)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").filter(keep), batch.column("item").filter(keep), pa.array(begin), pa.array(end)],
                ["row", "item", "begin", "end"])
    return run


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, gram: int = GRAM
                  ) -> DataFrame:
    """One row per document row: its id, word count, matching items and the word runs shared with them.

    A run is ``window`` or more words found in the same order in an item, and
    runs may overlap (see ``covered``); an
    item with fewer words counts where it stands as a whole. Words are compared
    without ASCII case or punctuation. Null and empty texts have no words and
    match nothing; repeated document rows each get their row, repeated items
    count once, an item without an id adds runs but no item. Other columns are
    ignored. Result: ``id, n_words, items (sorted strings), runs (begin, end)``.
    """
    texts = items.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    counted = fingerprints(texts, window, gram, [], True)
    lengths = sorted(r[0] for r in counted.where(f"n_words between 1 and {window - 1}")
                     .select(F.col("n_words").cast("int")).distinct().collect())
    prints = written(
        fingerprints(texts, window, gram, lengths, True).select(F.col("id").alias("item"), F.inline("marks"))
        .select("item", "gram", F.col("short").alias("item_short"), F.col("near").alias("item_near")).distinct(),
        "benchmark-prints")
    passes = value_filter(prints, "gram")
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = written(fingerprints(own, window, gram, lengths, False, passes)
                     .withColumn("row", F.monotonically_increasing_id()), "document-prints")
    found = (marked.where(F.size("marks") > 0).select("row", F.inline("marks"))
             .join(small_side(prints, BROADCAST_PRINTS), "gram").where("short = item_short")
             .select("row", "item", "at", "short", "near", "item_near"))
    runs = arrow_stage(found, _extend(window, gram), "row bigint, item string, begin bigint, end bigint")
    per_row = runs.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"),
                                      F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("runs"))
    return (marked.select("row", "id", "n_words").join(per_row, "row", "left")
            .select("id", "n_words",
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("runs", F.array().cast("array<struct<begin: bigint, end: bigint>>")).alias("runs")))


def covered(runs: str) -> F.Column:
    """Number of words in the union of sorted runs."""
    return F.expr(f"""aggregate({runs}, named_struct('upto', 0L, 'n', 0L), (a, r) -> named_struct(
        'upto', greatest(a.upto, r.end), 'n', a.n + greatest(0L, r.end - greatest(a.upto, r.begin)))).n""")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages shared with benchmark items, and with which items."""
    found = contamination(documents_table(spark, root), documents_table(spark, root, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", covered("runs").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"))
