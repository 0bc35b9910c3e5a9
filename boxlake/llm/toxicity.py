"""Toxic spans tagged by a linear-chain conditional random field, and document scores from its marginals.

Each word is clean or toxic. A word's score for the toxic tag comes from the
word and its beginnings, if they are in the learned lexicon, and from its
neighbour's tag.
Forward and backward sums over whole texts give each word's probability of the
toxic tag.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm.labelled import fold, one_label, training_sample
from boxlake.llm.stages import arrow_stage, documents_table
from boxlake.llm.words import Words, characters, lists, words_of

#: Labelled documents used for fitting, half of each label, none longer than this many characters.
TRAINING_ROWS = 2_000
TRAINING_CHARS = 20_000
#: Besides the whole word, its first bytes are looked up in the lexicon, so that inflected words count too.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A lexicon entry's log-likelihood gain from knowing the document's label, and its least share in toxic documents.
LEAST_EVIDENCE = 12.0
LEAST_SHARE = 0.8
#: Marginals below this don't add to a document's score, so that long clean texts don't look toxic.
NOTED = 0.2


def running_products(steps: np.ndarray) -> np.ndarray:
    """Row t is (1, 1) times the 2 x 2 matrices 0 to t, scaled to sum to one.

    The chain is cut into about sqrt(n) blocks that advance side by side: first
    each block's own product, then the vector that enters each block, then all rows.
    """
    n = len(steps)
    width = max(1, int(np.sqrt(n)))
    count = -(-n // width)
    padded = np.broadcast_to(np.eye(2), (count * width, 2, 2)).copy()
    padded[:n] = steps
    blocks = np.ascontiguousarray(padded.reshape(count, width, 2, 2).transpose(1, 2, 3, 0))
    product = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, count))
    for m in blocks:
        product = np.stack([product[:, :1] * m[0, 0] + product[:, 1:] * m[1, 0],
                            product[:, :1] * m[0, 1] + product[:, 1:] * m[1, 1]], 1)[:, :, 0]
        product = product / product.sum((0, 1))
    entering, vector = np.empty((2, count)), np.ones(2)
    for b in range(count):
        entering[:, b] = vector
        vector = vector @ product[:, :, b]
        vector = vector / vector.sum()
    out, vector = np.empty((width, 2, count)), entering
    for j, m in enumerate(blocks):
        vector = vector[0] * m[0] + vector[1] * m[1]
        vector = vector / vector.sum(0)
        out[j] = vector
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def word_features(words: Words) -> np.ndarray:
    """One row for the words' own hashes and one for each length of beginning."""
    return np.stack([words.hashes, *(words.beginnings(size) for size in BEGINNINGS)])


@dataclass
class Tagger:
    """Scores of a fitted field: ``weights[i]`` for a word with the feature ``lexicon[i]``, the last for every word."""
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray  # from tag, to tag
    slope: float = 0.0
    offset: float = 0.0

    def features(self, words: Words) -> np.ndarray:
        """Positions in the lexicon of each word's features; its length where there is none."""
        found = word_features(words)
        if not len(self.lexicon):
            return np.zeros(found.shape, np.int64)
        at = np.minimum(np.searchsorted(self.lexicon, found), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == found, at, len(self.lexicon))

    def steps(self, features: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """The chain's matrices; a text's first word forgets what stood before it."""
        move = np.exp(self.transitions)
        steps = np.where(opens[:, None, None], np.ones((2, 2)), move)
        extra = np.append(self.weights[:-1], 0)
        toxic = np.exp(np.clip(self.weights[-1] + extra[features].sum(0), -30, 30))
        return steps * np.stack([np.ones(len(toxic)), toxic], 1)[:, None, :]

    def forward_backward(self, features, opens):
        """Chain matrices, forward rows and backward rows."""
        steps = self.steps(features, opens)
        ahead = running_products(steps)
        behind = np.full((len(steps), 2), 0.5)
        if len(steps) > 1:
            behind[:-1] = running_products(steps[1:][::-1].transpose(0, 2, 1))[::-1]
        return steps, ahead, behind

    def marginals(self, words: Words) -> np.ndarray:
        """Each word's probability of the toxic tag, given its whole text."""
        if not len(words.hashes):
            return np.zeros(0)
        opens = np.zeros(len(words.hashes), bool)
        opens[words.first[:-1][words.counts() > 0]] = True
        _, ahead, behind = self.forward_backward(self.features(words), opens)
        both = ahead * behind
        return both[:, 1] / both.sum(1)

    def score(self, amount: np.ndarray) -> np.ndarray:
        """Document probability from the amount of toxic words."""
        return 1 / (1 + np.exp(-(self.offset + self.slope * amount)))


def toxic_amount(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Log of one plus the expected number of toxic words in each text, over words with a marginal worth noting."""
    sums = np.zeros(len(marginals) + 1)
    np.cumsum(np.where(marginals >= NOTED, marginals, 0), out=sums[1:])
    return np.log1p(np.diff(sums[words.first]))


def toxic_features(found: np.ndarray, opens: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features whose words follow many different words in toxic documents and few in clean ones.

    Counting different neighbours, not occurrences, keeps a copied passage from
    making its rare words look toxic.
    """
    before = np.where(opens, np.uint64(0), np.roll(found[0], 1))
    kept, share = [], max(toxic.mean(), 1e-6)
    for row in found:
        seen = pd.DataFrame({"word": row, "before": before, "toxic": toxic}).drop_duplicates()
        counts = seen.groupby("word")["toxic"].agg(["sum", "size"])
        bad, n = counts["sum"].to_numpy(float), counts["size"].to_numpy(float)
        gain = bad * np.log(np.maximum(bad, 1) / (n * share)) + (n - bad) * np.log(
            np.maximum(n - bad, 1) / (n * (1 - share)))
        kept.append(counts.index[(gain >= LEAST_EVIDENCE) & (bad >= LEAST_SHARE * n)].to_numpy(np.uint64))
    return np.unique(np.concatenate(kept))


def fit_tagger(sample: pd.DataFrame, steps: int = 60, rate: float = 0.3) -> Tagger:
    """Fit the field to texts with 0/1 document labels by gradient ascent on the tags' likelihood.

    Tags for training come from the labels: a word with a lexicon feature in a
    toxic document is toxic. Without documents of both labels the tagger marks nothing
    and scores every text with the toxic share.
    """
    labels = sample["label"].to_numpy(float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    tagger = Tagger(np.zeros(0, np.uint64), np.full(1, -6.0), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    parts = [w for w in words_of(pa.array(sample["text"], pa.large_string())) if w.high > w.low]
    if not parts or labels.min() == labels.max() or not sum(len(w.hashes) for w in parts):
        return tagger
    found = np.concatenate([word_features(w) for w in parts], axis=1)
    counts = np.concatenate([w.counts() for w in parts])
    toxic = np.repeat(labels, counts) == 1
    opens = np.zeros(found.shape[1], bool)
    opens[(np.cumsum(counts) - counts)[counts > 0]] = True
    tagger.lexicon = toxic_features(found, opens, toxic)
    tagger.weights = np.append(np.zeros(len(tagger.lexicon)), -4.0)
    del found
    size, ends = len(tagger.weights), np.cumsum([len(w.hashes) for w in parts])

    def per_feature(features, values):
        sums = sum(np.bincount(row, values, size) for row in features)
        sums[-1] = values.sum()
        return sums

    # One slice of texts at a time, so that the working arrays stay small.
    pieces = []
    wanted_words, seen, wanted_moves = np.zeros(size), np.ones(size), np.zeros((2, 2))
    for words, end in zip(parts, ends, strict=True):
        here = slice(end - len(words.hashes), end)
        features = tagger.features(words).astype(np.int32)
        tags = (toxic[here] & (features < size - 1).any(0)).astype(int)
        pairs = ~opens[here][1:]
        wanted_words += per_feature(features, tags)
        seen += per_feature(features, np.ones(len(tags)))
        wanted_moves += np.bincount(2 * tags[:-1][pairs] + tags[1:][pairs], minlength=4).reshape(2, 2)
        pieces.append((features, opens[here], pairs))
    squares = [np.full(size, 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(steps):
        expected, moves = np.zeros(size), np.zeros((2, 2))
        for features, first, pairs in pieces:
            chain, ahead, behind = tagger.forward_backward(features, first)
            both = ahead * behind
            expected += per_feature(features, both[:, 1] / both.sum(1))
            edge = ahead[:-1, :, None] * chain[1:] * behind[1:, None, :]
            moves += (edge / edge.sum((1, 2))[:, None, None])[pairs].sum(0)
        slopes = [(wanted_words - expected) / seen - 1e-4 * tagger.weights,
                  (wanted_moves - moves) / len(toxic) - 1e-4 * tagger.transitions]
        for values, square, slope in zip((tagger.weights, tagger.transitions), squares, slopes, strict=True):
            square += slope ** 2
            values += rate * slope / np.sqrt(square) * 2
    amount = np.concatenate([toxic_amount(w, tagger.marginals(w)) for w in parts])
    for _ in range(50):
        p = tagger.score(amount)
        x = np.stack([amount, np.ones(len(p))], 1)
        pull = x.T @ (labels - p) - 0.1 * np.array([tagger.slope, 0])
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-6])
        move = np.clip(np.linalg.solve(bend, pull), -2, 2)
        tagger.slope, tagger.offset = tagger.slope + move[0], tagger.offset + move[1]
    return tagger


def learn_tagger(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> Tagger:
    """Fit a tagger to at most ``training_rows`` labelled documents of up to TRAINING_CHARS characters."""
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return fit_tagger(training_sample(own.where(F.length("text") <= TRAINING_CHARS),
                                      one_label(labels, id_col, label_col), training_rows, per_label=True))


def tag_toxicity(docs: DataFrame, tagger: Tagger, text_col: str = "text", score_col: str = "toxicity",
                 spans_col: str = "toxic_spans", least: float = 0.5) -> DataFrame:
    """Add each text's toxicity score and the character ranges of its toxic words.

    Null and empty texts have no spans and the score of a text without toxic
    words. Every other column passes through; a column that already has one of
    the new names is replaced.
    """
    rest = docs.drop(score_col, spans_col)
    names = [*rest.columns, score_col, spans_col]

    def run(batches):
        for batch in batches:
            for words in words_of(batch.column(names.index(text_col))):
                p = tagger.marginals(words)
                at = np.flatnonzero(p >= least)
                chars = characters(words.data)
                text = np.searchsorted(words.first, at, "right") - 1
                base = chars[words.offsets[text]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(chars[words.start[at]] - base), pa.array(chars[words.end[at]] - base)],
                    ["begin", "end"])
                kept = [c.slice(words.low, words.high - words.low) for c in batch.columns]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(tagger.score(toxic_amount(words, p))),
                     lists(np.searchsorted(at, words.first), spans)], names)

    schema = rest.withColumns({score_col: F.lit(0.0), spans_col: F.array().cast(
        "array<struct<begin: bigint, end: bigint>>")}).schema
    return arrow_stage(rest, run, schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, and how many of its words are."""
    docs = documents_table(spark, root).select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    tagger = learn_tagger(docs.where(~held_out), documents_table(spark, root, "labels"))
    return tag_toxicity(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_spans")
