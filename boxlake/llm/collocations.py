"""Phrases whose words stand together more often than their parts would suggest.

Texts are cut by prefix-free parsing: a chunk begins wherever three consecutive
words hash to a trigger, and ends with the next trigger's words. Copied texts
thus fall into the same chunks whatever stands around them. Equal chunks are
counted once, in a dictionary with their numbers of occurrences, and phrases are
counted inside distinct chunks, weighted by these. Neighbouring chunks share
three words; a phrase belongs to the chunk in which it starts before them.

Phrases are counted from one word upwards. A longer phrase is counted only where
both phrases one word shorter may be frequent, which never loses a frequent one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.functions.ordering import top_n
from boxlake.llm.similar_sets import may_hold, value_filter
from boxlake.llm.stages import arrow_stage, documents_table, written
from boxlake.llm.words import FOLD, Words, mix, words_of

LONGEST = 4
#: Words that neighbouring chunks share: one less than the longest phrase.
SHARED = LONGEST - 1
#: One of so many places begins a new chunk.
EVERY = 32

_BYTES = np.arange(256)
#: Characters that end a piece of text; no phrase reaches across them.
ENDS = np.isin(_BYTES, [ord(c) for c in ".,;:!?\n\v\f\r"])
#: Everything else but blanks and tabs makes up words.
WORDS = ~(ENDS | np.isin(_BYTES, [ord(" "), ord("\t")]))


def _stretches(words: Words, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """Lower-cased text from the start of word ``begin`` to the end of the word before ``end``, for each pair."""
    start, size = words.start[begin], words.end[end - 1] - words.start[begin]
    offsets = np.zeros(len(size) + 1, np.int64)
    np.cumsum(size, out=offsets[1:])
    data = FOLD[words.data][np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _parse(batches):
    """The chunks of each text, with single blanks between words, and whether each is its text's last one."""
    for batch in batches:
        texts = pc.replace_substring_regex(batch.column("text"), "\t[ \t]*| [ \t]+", " ")
        for words in words_of(texts, WORDS):
            hashes, whole = words.grams(SHARED)
            cut = whole & (hashes % np.uint64(EVERY) == 0)
            filled = words.first[:-1][words.counts() > 0]
            cut[filled] = True
            begin = np.flatnonzero(cut)
            last = np.append(np.isin(begin[1:], filled), True)[:len(begin)]
            end = np.where(last, words.last()[begin], np.append(begin[1:], 0)[:len(begin)] + SHARED)
            text = np.searchsorted(words.first, begin, "right") - 1 + words.low
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(text)), _stretches(words, begin, end), pa.array(last)],
                ["lang", "chunk", "last"])


def chunk_dictionary(texts: DataFrame) -> DataFrame:
    """``lang, chunk, last, times``: the distinct chunks of all texts and how often each occurs."""
    return arrow_stage(texts, _parse, "lang string, chunk string, last boolean").groupBy("lang", "chunk", "last").agg(
        F.count(F.lit(1)).alias("times"))


def _counted(lang: pa.Array, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    """``lang, phrase, n``: equal rows united and their times added."""
    lang, phrases = lang.dictionary_encode(), phrases.dictionary_encode()
    kinds = max(len(phrases.dictionary), 1)
    both, place = np.unique(lang.indices.to_numpy().astype(np.int64) * kinds + phrases.indices.to_numpy(),
                            return_inverse=True)
    n = np.zeros(len(both), np.int64)
    np.add.at(n, place, times)
    return pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(both // kinds)),
                                       phrases.dictionary.take(pa.array(both % kinds)), pa.array(n)],
                                      ["lang", "phrase", "n"])


def _lang_codes(column: pa.Array) -> np.ndarray:
    """A 64-bit code of each row's language."""
    spelled = column.dictionary_encode()
    codes = [int.from_bytes(s.encode()[:7].ljust(8, b"\1"), "little") for s in spelled.dictionary.to_pylist()]
    return mix(np.array(codes, np.uint64))[spelled.indices.to_numpy()] if codes else np.zeros(0, np.uint64)


def _phrase_filter(phrases: DataFrame, k: int) -> np.ndarray:
    """A filter that passes the phrases of k words of a table, and few others."""
    def keys(batches):
        for batch in batches:
            lang = _lang_codes(batch.column("lang"))
            for words in words_of(batch.column("phrase"), WORDS):
                found = words.grams(k)[0][words.first[:-1]] ^ lang[words.low:words.high]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["key"])

    return value_filter(arrow_stage(phrases.select("lang", "phrase"), keys, "key bigint"), "key")


def _phrases(k: int, shorter: np.ndarray | None):
    """Count phrases of k words in distinct chunks, where both phrases of k - 1 words may be among ``shorter``."""
    def run(batches):
        for batch in batches:
            lang, times = _lang_codes(batch.column("lang")), batch.column("times").to_numpy()
            last = batch.column("last").to_numpy(zero_copy_only=False)
            for words in words_of(batch.column("chunk"), WORDS):
                row = np.repeat(np.arange(words.low, words.high), words.counts())
                piece = np.cumsum(np.append(0, ENDS[words.data]))[words.start]
                place = np.arange(len(row))
                end = place + k - 1
                whole = (end < words.last()) & (last[row] | (place < words.last() - SHARED))
                whole &= piece == piece[np.minimum(end, len(row) - 1)]
                if shorter is not None:
                    likely = may_hold(shorter, words.grams(k - 1)[0] ^ lang[row])
                    whole &= likely & np.append(likely[1:], False)
                at = np.flatnonzero(whole)
                yield _counted(batch.column("lang").take(pa.array(row[at])), _stretches(words, at, at + k), times[row[at]])
    return run


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, f`` of phrases of up to four words found ``least`` times or more, and words per ``lang``."""
    chunks = written(chunk_dictionary(texts), "chunks")
    levels, total, shorter = [], None, None
    for k in range(1, LONGEST + 1):
        counted = arrow_stage(chunks, _phrases(k, shorter), "lang string, phrase string, n bigint").groupBy(
            "lang", "phrase").agg(F.sum("n").alias("f"))
        if k == 1:
            counted = written(counted, "word-counts")
            total = counted.groupBy("lang").agg(F.sum("f").alias("n"))
        level = written(counted.where(F.col("f") >= least), "frequent-phrases")
        shorter = _phrase_filter(level, k) if k < LONGEST else None
        levels.append(level.select("lang", "phrase", F.lit(k).alias("size"), "f"))
    return reduce(DataFrame.unionByName, levels), total


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                 inside_percent: int = 80, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to four words, by how firmly their parts belong together.

    Texts are lower-cased (A to Z), split into pieces at ``. , ; : ! ?`` and line
    ends, and these into words at blanks and tabs. A phrase found a >= ``least``
    times is cut into two parts, found l and r times; the cut with the smallest
    floor(2,000,000 * a / (l + r)) gives its score. A phrase is left out if a
    longer one holds it and occurs at least ``inside_percent`` percent as often.
    Higher scores come first, then more frequent phrases, then their spelling.
    Result: ``lang, rank, phrase, a, l, r, n, score`` with n words in the language.

    A null language counts as ``und``; null and empty texts have no words.
    Repeated rows count each time, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text")).where("text is not null")
    counts, total = frequent_phrases(texts, least)
    found = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = found.select("lang", "phrase", F.col("f").alias("a"), "words", "size",
                        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("x"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("y"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("x"), F.col("f").alias("l")), ["lang", "x"])
            .join(counts.select("lang", F.col("phrase").alias("y"), F.col("f").alias("r")), ["lang", "y"]))
    score = F.expr("(cast(2000000 as decimal(8, 0)) * cast(a as decimal(19, 0))) div cast(l + r as decimal(19, 0))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = found.where("size > 2").select("lang", "f", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), "
        "i -> array_join(slice(words, i, k), ' '))))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = (weakest.join(inner, ["lang", "phrase"], "left")
            .where(F.expr(f"longer is null or 100 * longer < {inside_percent} * a"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = top_n(kept, ["lang"], [F.col("score").desc(), F.col("a").desc(), "phrase"], top, ["phrase"])
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                           "n", "score")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 firmest phrases of each language among the documents."""
    return collocations(documents_table(spark, root))
