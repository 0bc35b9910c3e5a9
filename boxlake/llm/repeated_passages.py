"""Passages that repeat across texts, edited or not, found through paragraphs with MinHash bands.

Authors' paragraph marks don't survive copying, so paragraphs are cut by
content: one of PARAGRAPH words begins at the smallest word-pair hash of every
stretch of STRETCH words. PARAGRAPH + STRETCH unedited words that stand in two
texts, whatever surrounds them, thus give both the same paragraph. Texts that
share PASSAGE words around one, or a band of it and of what is nearby, are then
compared word by word around these places, which gives the true ends of what they share.
"""

from __future__ import annotations

from functools import partial
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxlake.llm.decontaminate import kept_grams
from boxlake.llm.similar_sets import groups, may_hold, value_filter
from boxlake.llm.stages import arrow_stage, documents_table, small_side, written
from boxlake.llm.words import Words, lists, long_grams, mix, words_of

#: Least number of words of a shared passage. Shared sentences are shorter.
PASSAGE = 50
#: A passage with one word changed keeps half of its words in a row, which hold a paragraph.
PARAGRAPH = 15
STRETCH = PASSAGE // 2 - PARAGRAPH
SHINGLE = 5
#: Edited words are part of a passage if so many equal ones for each stand on either side.
EQUAL_PER_EDITED = 4
#: One MinHash component a band. Equal paragraphs agree in both bands and ones with a Jaccard
#: similarity of 0.8 in at least one with probability 0.96; unrelated ones in none.
BANDS = 2
#: Shingles on each side of a paragraph that tell a passage from a sentence in other surroundings.
NEARBY = 20
#: Up to so many pairs are sent to the texts; more are shuffled together with them.
SMALL_PAIRS = 500_000


def paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and band hashes of each paragraph that fits its text."""
    at, _ = kept_grams(words, STRETCH + 1, 2)
    at = at[at + PARAGRAPH <= words.last()[at]] if len(at) else at
    inside = words.grams(SHINGLE)[0][at[:, None] + np.arange(PARAGRAPH - SHINGLE + 1)]
    return at, np.stack([mix(mix(inside + np.uint64(b + 1)).min(1) + np.uint64(b)) for b in range(BANDS)], 1)


def _contents(words: Words) -> list[bytes | None]:
    """A digest of all words of each text; texts too short for a passage have none."""
    short = words.hashes.astype(np.uint32)
    return [md5(short[a:b].tobytes()).digest() if b - a >= PASSAGE else None
            for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def _values(find):
    """What ``find`` gives for the words, as place and hash, with a number for the text's content; once per text."""
    def run(batches):
        for batch in batches:
            for words in words_of(batch.column("text")):
                place, values = find(words)
                digests = np.frombuffer(b"".join(d[:4] if d else bytes(4) for d in _contents(words)), np.int32)
                content = digests[np.searchsorted(words.first, place, "right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(content)], ["value", "content"])
    return run


def _band_values(words: Words) -> tuple[np.ndarray, np.ndarray]:
    at, bands = paragraphs(words)
    return np.repeat(at, BANDS), bands.ravel()


def _in_several(texts: DataFrame, find) -> np.ndarray:
    """A filter of the values that ``find`` gives for texts of different content."""
    values = arrow_stage(texts, _values(find), "value bigint, content int").groupBy("value").agg(
        F.min("content").alias("low"), F.max("content").alias("high"))
    return value_filter(values.where("low < high"), "value")


def _nearby(words: Words, at: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """A MinHash component of what stands before and after each paragraph, and whether anything does."""
    shingles, whole = words.grams(SHINGLE)
    text = np.searchsorted(words.first, at, "right") - 1
    low, high = words.first[text][:, None], words.first[text + 1][:, None]
    least, some = [], []
    for side, begin in enumerate((-NEARBY, PARAGRAPH - SHINGLE + 1)):
        where = at[:, None] + np.arange(begin, begin + NEARBY)
        inside = (where >= low) & (where + SHINGLE <= high)
        seed = np.uint64(2 * band + side + BANDS + 1)
        hashes = np.where(inside, mix(shingles[np.where(inside, where, 0)] + seed), ~np.uint64(0))
        least.append(mix(hashes.min(1, initial=~np.uint64(0)) + seed))
        some.append(inside.any(1))
    return np.stack(least, 1), np.stack(some, 1)


def meeting_keys(words: Words, passes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all that two texts may meet under.

    These are the bands of each paragraph that the filter lets through, together
    with what is nearby (odd numbers), and every run of PASSAGE words that may stand
    in another text (even ones): the filter lets all paragraphs through that the run
    alone decides on.
    """
    at, bands = paragraphs(words)
    live = may_hold(passes, bands)
    own = np.zeros(len(words.hashes) + 1, np.int64)
    own[at[~live.all(1)] + 1] = 1
    own = np.cumsum(own)
    begin = np.arange(max(len(words.hashes) - PASSAGE + 1, 0))
    begin = begin[(begin + PASSAGE <= words.last()[begin])
                  & (own[begin + PASSAGE - PARAGRAPH + 1] == own[begin + STRETCH - 1])]
    places, keys = [begin], [long_grams(words, PASSAGE)[begin] & ~np.uint64(1)]
    for band in range(BANDS):
        met = live[:, band]
        near, some = _nearby(words, at[met], band)
        places.append(np.repeat(at[met], 2)[some.ravel()])
        keys.append(mix(near + bands[met, band][:, None])[some] | np.uint64(1))
    return np.concatenate(places), np.concatenate(keys)


def _keys(passes: np.ndarray, several: np.ndarray):
    """Keys that two texts have, with their first and last place in the text, and the word hashes of texts with any."""
    def run(batches):
        for batch in batches:
            for words in words_of(batch.column("text")):
                place, keys = meeting_keys(words, passes)
                shared = may_hold(several, keys)
                place, keys = place[shared], keys[shared]
                text = np.searchsorted(words.first, place, "right") - 1
                order = np.lexsort((place, keys, text))
                place, keys, text = place[order], keys[order], text[order]
                new = np.ones(len(keys) + 1, bool)
                new[1:-1] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
                ends = np.searchsorted(text[new[:-1]], np.arange(len(words.first)))
                place = (place - words.first[text]).astype(np.int32)
                short = words.hashes.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.low, words.high - words.low), pa.array(words.counts()),
                     pa.array(_contents(words), pa.binary()), lists(ends, pa.array(keys[new[:-1]].view(np.int64))),
                     lists(ends, pa.array(place[new[:-1]])), lists(ends, pa.array(place[new[1:]])),
                     pa.array([short[a:b].tobytes() if k else None for a, b, k in zip(
                         words.first[:-1], words.first[1:], np.diff(ends), strict=True)], pa.binary())],
                    ["id", "n_words", "content", "keys", "low", "high", "words"])
    return run


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many words are equal from the start on."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        same = a[at:min(at + step, n)] == b[at:min(at + step, n)]
        if not same.all():
            return at + int(same.argmin())
        at, step = at + len(same), step * 4
    return n


def _shingles(words: np.ndarray) -> np.ndarray:
    h = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for j in range(SHINGLE):
        h = mix(h + words[j:len(h) + j])
    return h


def shared_passages(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Begin and end in a, and begin and end in b, of each passage that two texts (as word hashes) share.

    Equal runs of words are extended both ways as far as they go, and joined
    across edited words where enough equal ones stand on either side.
    """
    other = _shingles(b)
    order = np.argsort(other, kind="stable")
    own, other = _shingles(a), other[order]
    low, high = np.searchsorted(other, own), np.searchsorted(other, own, "right")
    hits = np.flatnonzero(low < high)
    found, at, next_b = [], 0, 0
    while (k := int(np.searchsorted(hits, at))) < len(hits):
        i = int(hits[k])
        places = order[low[i]:high[i]]
        j = int(places[int(np.searchsorted(places, next_b)) % len(places)])
        back = _agree(a[:i][::-1], b[:j][::-1])
        length = back + _agree(a[i:], b[j:])
        i, j = i - back, j - back
        while found and found[-1][0] >= i:
            found.pop()
        if found:
            begin_a, end_a, begin_b, end_b, equal = found[-1]
            over = max(end_a - i, end_b - j, 0)
            edited = max(i - end_a, j - end_b) + over
            if j > begin_b and EQUAL_PER_EDITED * edited <= min(equal, length - over):
                found[-1] = (begin_a, i + length, begin_b, j + length, equal + length - over)
            else:
                found.append((i, i + length, j, j + length, length))
        else:
            found.append((i, i + length, j, j + length, length))
        at, next_b = max(at + 1, i + length - SHINGLE + 1), j + length - SHINGLE + 1
    return [f[:4] for f in found if min(f[1] - f[0], f[3] - f[2]) >= PASSAGE]


def _compare(batches):
    for batch in batches:
        rows = [(a, b, i + p[0], i + p[1], j + p[2], j + p[3]) for a, b, i, j, x, y in zip(*(
                    batch.column(c).to_pylist() for c in ("a", "b", "from_a", "from_b", "words_a", "words_b")), strict=True)
                for p in shared_passages(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32))]
        columns = np.array(rows, np.int64).reshape(-1, 6).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "begin_a", "end_a", "begin_b", "end_b"])


def _united(batches):
    """Unite the ranges of each row that overlap; a word that should go from the row isn't kept."""
    for batch in batches:
        out = []
        for n, ranges in zip(batch.column("n_words").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            state = np.zeros(n + 2, np.int8)
            for r in sorted(ranges, key=lambda r: not r["keep"]):
                state[r["begin"] + 1:r["end"] + 1] = 1 if r["keep"] else 2
            edges = np.flatnonzero(np.diff(state))
            out.append([{"begin": int(x), "end": int(y), "keep": bool(state[x + 1] == 1)}
                        for x, y in zip(edges[:-1], edges[1:], strict=True) if state[x + 1]])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.list_(pa.struct(
            [("begin", pa.int64()), ("end", pa.int64()), ("keep", pa.bool_())])))], ["row", "passages"])


PASSAGES = "array<struct<begin: bigint, end: bigint, keep: boolean>>"


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: ``id, n_words, group`` and the ``passages`` it shares with other rows.

    A passage has PASSAGE or more words (``begin``, ``end``: positions from 0),
    without regard to case and punctuation, and may be edited in up to a fifth
    of them. It is kept (``keep``) in
    the first row that has it and should go from the others. Shared passages join
    rows into groups; a row without any is a group of its own, as are null,
    empty and short texts. Repeated rows share all their words. ``group`` is a
    number that is only good for comparison, and other columns are ignored.

    Of rows with the same words only the first is compared with others; the rest
    repeat it as a whole.
    Rows that share PASSAGE unedited words are always joined: all that have them are
    compared with the first one. Edited passages are found by MinHash: rows meet
    under a paragraph and what stands next to it, and are compared with the first
    and the last of those, so that a sentence in other surroundings hides none.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    passes = _in_several(own.select("text"), _band_values)
    several = _in_several(own.select("text"), partial(meeting_keys, passes=passes))
    marked = written(arrow_stage(own, _keys(passes, several),
                                 f"id {kind}, n_words bigint, content binary, keys array<bigint>, low array<int>, "
                                 "high array<int>, words binary")
                     .withColumn("row", F.monotonically_increasing_id()), "passage-keys")
    first = marked.where("content is not null").groupBy("content").agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies = written(marked.select("row", "n_words", "content").join(first, "content").where("row != first").drop("content"),
                     "copies")
    places = marked.select("row", "keys", "low", "high").join(copies.select("row"), "row", "left_anti").select(
        "row", F.inline(F.arrays_zip(F.col("keys").alias("key"), "low", "high")))
    same = Window.partitionBy("key")
    met = places.select("key", F.struct("row", "low", "high").alias("own")).withColumns(
        {"first": F.min("own").over(same), "last": F.max("own").over(same)}).where("first.row < last.row")
    met = met.select("own", F.explode(F.expr("if(key & 1 = 1, array(first, last), array(first))")).alias("other")).where(
        "own.row != other.row")
    pairs = written(met.select(F.greatest("own", "other").alias("a"), F.least("own", "other").alias("b"))
                    .groupBy(F.col("a.row").alias("a"), F.col("b.row").alias("b")).agg(
                        F.min("a.low").alias("from_a"), F.max("a.high").alias("to_a"),
                        F.min("b.low").alias("from_b"), F.max("b.high").alias("to_b")), "passage-pairs")
    # Only the words around what a pair shares go with it.
    texts = marked.where("words is not null").select("row", "words")
    parts = small_side(pairs, SMALL_PAIRS).select("a", "b", F.explode(F.expr(
        "array(struct(a as row, from_a as low, to_a as high), struct(b as row, from_b as low, to_b as high))")).alias("part"))
    parts = parts.select("a", "b", "part.row", F.expr(f"greatest(part.low - {PASSAGE}, 0)").alias("from"), "part.high")
    cut = texts.join(parts, "row").select("a", "b", F.struct((F.col("row") == F.col("b")).alias("second"), "from", F.expr(
        f"substring(words, 4 * from + 1, 4 * (high + {2 * PASSAGE} - from))").alias("words")).alias("part"))
    both = cut.groupBy("a", "b").agg(F.sort_array(F.collect_list("part")).alias("parts")).selectExpr(
        "a", "b", "parts[0].from as from_a", "parts[1].from as from_b", "parts[0].words as words_a", "parts[1].words as words_b")
    found = written(arrow_stage(both, _compare,
                                "a bigint, b bigint, begin_a bigint, end_a bigint, begin_b bigint, end_b bigint"),
                    "shared-passages")
    grouped = groups(found.select("a", "b").distinct().unionByName(copies.select(F.col("row").alias("a"), F.col("first").alias("b"))))

    ranges = found.selectExpr("a as row", "begin_a as begin", "end_a as end", "false as keep").unionByName(
        found.selectExpr("b as row", "begin_b as begin", "end_b as end", "true as keep")).unionByName(
        copies.selectExpr("row", "0L as begin", "n_words as end", "false as keep")).unionByName(
        copies.selectExpr("first as row", "0L as begin", "n_words as end", "true as keep").distinct())
    listed = ranges.groupBy("row").agg(F.collect_set(F.struct("begin", "end", "keep")).alias("ranges"))
    passages = arrow_stage(listed.join(marked.select("row", "n_words"), "row").select("row", "n_words", "ranges"),
                           _united, f"row bigint, passages {PASSAGES}")
    return (marked.select("row", "id", "n_words").join(passages, "row", "left")
            .join(grouped.withColumnRenamed("node", "row"), "row", "left")
            .select("id", "n_words", F.coalesce("root", "row").alias("group"),
                    F.coalesce("passages", F.array().cast(PASSAGES)).alias("passages")))


def passage_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of documents that shared passages connect, and the word ranges that repeat in each.

    ``class_id`` is the smallest document id of the class.
    """
    found = written(repeated_passages(documents_table(spark, root)), "passage-groups")
    classes = found.groupBy("group").agg(F.min("id").alias("class_id"))
    return found.join(classes, "group").select(
        F.col("id").alias("doc_id"), "class_id", "n_words", F.size("passages").cast("long").alias("n_repeated"),
        F.filter("passages", lambda p: ~p["keep"]).alias("removed"))
