"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A text is a bag of five-word shingles, each weighted by how often it occurs.
Two texts' signatures agree in a component with a probability equal to their
weighted Jaccard similarity. Bands of components find candidates, and the bags
themselves decide.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm.similar_sets import groups, may_hold, shared_buckets, similar_links, value_filter
from boxlake.llm.stages import arrow_stage, documents_table, written
from boxlake.llm.words import Words, lists, mix, words_of

SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: 32 bands of 8 components find a pair of similarity 0.8 with probability 0.997, and one of 0.5 with 0.12.
BANDS, ROWS = 32, 8
COMPONENTS = BANDS * ROWS


def weighted_shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct shingle, by text; a text with fewer words is one shingle."""
    hashes, whole = words.grams(size)
    at = np.flatnonzero(whole)
    shingles = [hashes[at]]
    for n in range(1, size):
        short = words.first[:-1][words.counts() == n]
        shingles.append(words.grams(n)[0][short])
        at = np.concatenate([at, short])
    shingles = np.concatenate(shingles)
    text = np.searchsorted(words.first, at, "right") - 1
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    begin = np.flatnonzero(new)
    return text[begin], shingles[begin], np.diff(np.append(begin, len(text)))


def bag_signatures(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int,
                   components: int = COMPONENTS) -> np.ndarray:
    """BagMinHash signatures, one row for each text; infinite for a text without shingles.

    Weights are cut into the ranges 1, 2, 3-4, 5-8 and so on. Each range of a
    shingle is a Poisson process whose rate is the range's length; its points
    fall on random components and weight levels, and count if the text's weight
    reaches their level. A component keeps the earliest point. Processes advance
    together and stop once they are past their text's latest component.
    """
    steps = np.ceil(np.log2(weights)).astype(np.int64) + 1
    of = np.repeat(np.arange(len(weights)), steps)
    level = np.arange(len(of)) - np.repeat(np.cumsum(steps) - steps, steps)
    below = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    length = np.maximum(below, 1)
    reached = np.minimum(weights[of] - below, length)
    seed = mix(shingles[of] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    owner, now = text[of], np.zeros(len(of))
    out = np.full(texts * components, np.inf)
    done, points = 0, 1
    while len(seed):
        number = np.arange(done, done + points, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
        draw = mix(seed[:, None] + number)
        wait = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / length[:, None]
        at = now[:, None] + np.cumsum(wait, axis=1)
        place = owner[:, None] * components + (mix(draw) % np.uint64(components)).astype(np.int64)
        counts = (reached == length)[:, None] | (
            (mix(draw + np.uint64(1)) % length[:, None].astype(np.uint64)).astype(np.int64) < reached[:, None])
        np.minimum.at(out, place[counts], at[counts])
        latest = out.reshape(texts, components).max(1)
        now = at[:, -1]
        live = now < latest[owner]
        seed, owner, now, length, reached = seed[live], owner[live], now[live], length[live], reached[live]
        done, points = done + points, min(2 * done + 1, 64)
    return out.reshape(texts, components)


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    parts = signatures.view(np.uint64).reshape(len(signatures), BANDS, ROWS)
    h = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for r in range(ROWS):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return h


def _content_keys(words: Words) -> list[bytes | None]:
    """A 128-bit key of each text's words in order; none for a text without words."""
    return [hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
            for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def _heads(keys: list[bytes | None]) -> np.ndarray:
    """The first 64 bits of each key, 0 for none."""
    return np.frombuffer(b"".join((k or bytes(16))[:8] for k in keys), np.uint64)


def _sign(batches):
    for batch in batches:
        for words in words_of(batch.column("text")):
            n = words.high - words.low
            signatures = bag_signatures(*weighted_shingles(words), n)
            keys = _content_keys(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(words.low, n), pa.array(keys, pa.binary()), pa.array(_heads(keys).view(np.int64)),
                 lists(np.arange(n + 1) * BANDS, pa.array(band_hashes(signatures).view(np.int64).ravel()))],
                ["id", "content", "head", "buckets"])


def _bags(passes: np.ndarray):
    """Numbered shingles (so that bags compare as sets) of the texts that the filter lets through."""
    def run(batches):
        for batch in batches:
            for words in words_of(batch.column("text")):
                keys = _content_keys(words)
                wanted = may_hold(passes, _heads(keys)) & (words.counts() > 0)
                text, shingles, weights = weighted_shingles(words)
                kept = wanted[text]
                text, shingles, weights = text[kept], shingles[kept], weights[kept]
                number = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
                elements = mix(np.repeat(shingles, weights) + number.astype(np.uint64))
                ends = np.searchsorted(np.repeat(text, weights), np.arange(len(keys) + 1))
                some = np.flatnonzero(wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[i] for i in some], pa.binary()),
                     pa.array([np.sort(elements[ends[i]:ends[i + 1]]).tobytes() for i in some], pa.binary())],
                    ["content", "bag"])
    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          least: float = LEAST_SIMILARITY) -> DataFrame:
    """``id, group`` for each document row; rows are in one group if similar texts connect them.

    Texts are similar if the bags of their five-word shingles have a weighted
    Jaccard similarity of ``least`` or more; case and punctuation don't count.
    Texts with the same words always share a group, and are compared with others
    only once. Null texts and texts without words each form a group of their
    own. ``group`` is a number that is only good for comparison. Repeated rows
    stay, and other columns are ignored.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    signed = written(arrow_stage(own, _sign, f"id {kind}, content binary, head bigint, "
                     "buckets array<bigint>")
                     .withColumn("row", F.monotonically_increasing_id()), "signatures")
    contents = written(signed.where("content is not null").groupBy("content", "head").agg(F.min("row").alias("node")),
                       "contents")
    nodes = signed.join(contents.select(F.col("node").alias("row")), "row").select(
        F.col("row").alias("node"), "buckets")
    members = written(shared_buckets(nodes), "buckets")
    wanted = written(contents.join(members.select("node").distinct(), "node"), "candidates")
    found = arrow_stage(own.select("text"), _bags(value_filter(wanted, "head")), "content binary, bag binary")
    bags = written(found.dropDuplicates(["content"]).join(wanted, "content").select("node", "bag"), "bags")
    links = similar_links(members, bags, least)
    return (signed.select("id", "content", "row").join(contents.drop("head"), "content", "left")
            .withColumn("node", F.coalesce("node", "row")).join(groups(links), "node", "left")
            .select("id", F.coalesce("root", "node").alias("group")))


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The smallest document id among each document's near duplicates, and their number."""
    found = written(near_duplicate_groups(documents_table(spark, root)), "groups")
    classes = found.groupBy("group").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return found.join(classes, "group").select(F.col("id").alias("doc_id"), "class_id", "class_size")
