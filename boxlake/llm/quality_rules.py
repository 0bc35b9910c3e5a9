"""Quality rules: fixed limits on document statistics, and boosted trees over them for the rest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm import boosted_trees
from boxlake.llm.labelled import one_label, training_sample
from boxlake.llm.stages import arrow_stage, documents_table, written
from boxlake.llm.words import LINES, TOKENS, characters, per_text, repeats, words_of

TRAINING_ROWS = 20_000
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)
MARKS = (np.arange(256) < 128) & ~DIGITS & ~CAPITALS & ~((np.arange(256) >= 97) & (np.arange(256) <= 122)) & TOKENS

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_same_as_last",
          "n_distinct_words", "n_capitals", "n_digits", "n_marks"]
#: What the trees see, and whether its growth may only lower (-1) the chance of being kept.
FEATURES = {
    "word_length": ("word_chars / greatest(n_words, 1)", 0),
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", -1),
    "mark_share": ("n_marks / greatest(word_chars, 1)", -1),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", -1),
    "same_as_last_share": ("n_same_as_last / greatest(n_words, 1)", -1),
    "dup_line_share": ("n_dup_lines / greatest(n_lines, 1)", -1),
    "capital_share": ("n_capitals / greatest(word_chars, 1)", -1),
    "digit_share": ("n_digits / greatest(word_chars, 1)", -1),
    "distinct_share": ("n_distinct_words / greatest(n_words, 1)", 0),
    "words_per_line": ("ln(1 + n_words / greatest(n_lines, 1))", 0),
    "log_words": ("ln(1 + n_words)", 0),
}


def _statistics(batches):
    for batch in batches:
        text = batch.column("text")
        for words, lines in zip(words_of(text, TOKENS, False), words_of(text, LINES, False), strict=True):
            n, at = len(words.hashes), characters(words.data)
            grams, whole = words.grams(3)
            again = repeats(words, np.where(whole, grams, words.hashes + np.arange(n, dtype=np.uint64)))[0] & whole
            repeated = again.copy()
            for j in (1, 2):
                repeated[j:] |= again[:n - j]
            held = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
            same = np.zeros(n, bool)
            same[1:] = words.hashes[1:] == words.hashes[:-1]
            same[words.first[:-1][words.counts() > 0]] = False
            counts = [
                words.counts(), per_text(words.first, at[words.end] - at[words.start]),
                per_text(words.offsets, SYMBOLS[words.data]),
                per_text(lines.first, repeats(lines, lines.hashes)[1] & held),
                per_text(words.first, repeated), per_text(lines.first, held), per_text(words.first, same),
                per_text(words.first, ~repeats(words, words.hashes)[1]),
                *(per_text(words.offsets, table[words.data]) for table in (CAPITALS, DIGITS, MARKS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(words.low, words.high - words.low), *(pa.array(c, pa.int64()) for c in counts)],
                ["id", *COUNTS])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text, one row per document row; null and empty texts count nothing.

    Words are runs of anything but ASCII white space. A word is repeated if it
    lies in a three-word window found twice or more in its text; a line is a
    duplicate if it has a word and equals an earlier line of its text.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    return arrow_stage(own, _statistics, f"id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", least_score: float = 0.5, training_rows: int = TRAINING_ROWS
                  ) -> DataFrame:
    """Statistics, ``score`` and ``kept`` of each document row.

    Texts under 50 words, or with over half of their words in repeated windows,
    fail outright. The rest are kept if the trees' probability of a good label
    is at least ``least_score``. The trees are fitted to at most
    ``training_rows`` labelled rows; without usable labels every score is one
    half. Repeated rows are judged alike, and other columns are ignored.
    """
    facts = written(document_statistics(docs, id_col, text_col), "document-statistics")
    features = [F.expr(e).cast("double").alias(c) for c, (e, _) in FEATURES.items()]
    sample = training_sample(facts.select("id", *features), one_label(labels, id_col, label_col), training_rows)
    forest = boosted_trees.fit(sample[list(FEATURES)].to_numpy(float), sample["label"].to_numpy(float),
                               np.array([sign for _, sign in FEATURES.values()]))
    names = list(FEATURES)

    def score(batches):
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy() for c in names], 1)
            kept = [batch.column(c) for c in ("id", *COUNTS)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(forest.probability(x))], ["id", *COUNTS, "score"])

    scored = arrow_stage(facts.select("*", *features), score, facts.schema.simpleString()[7:-1] + ", score:double")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep by their statistics."""
    judged = judge_quality(documents_table(spark, root), documents_table(spark, root, "labels"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "score")
