"""Log-likelihood of whole texts under a gated recurrent language model and a word-frequency model.

Words are counted over all training texts. The network (``gated_network``)
predicts the most frequent ones from everything before them in a text; any other
word gets the network's probability of such a word, times its share among them
by its count. So every word of every text has a probability, and all
probabilities sum to one.

The network starts from some whole texts. Then every task trains a copy of it on
all of its own texts, and the copies' mean, weighted by their words, is the model.

Counts of words that make up a fixed share of all words travel to the tasks. They
are few, whatever the corpus holds. All other words look their counts up in a
join, in which no word can be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm.gated_network import Network, Trainer
from boxlake.llm.labelled import fold
from boxlake.llm.stages import arrow_stage, documents_table, written
from boxlake.llm.words import TOKENS, lists, slices, text_buffers, words_of

#: Training texts that the network starts from, each as a whole, and how often it reads them.
TRAINING_TEXTS = 1_500
PASSES = 2
#: Texts read side by side in training: fewer mean more steps towards the best network.
TRAINING_LANES = 32
#: Size of steps when the tasks go on with all texts: copies that stray less have a better mean.
SHARED_RATE = 0.001
#: Tasks learn longer texts in pieces of this many words, side by side.
PIECE = 4_096
#: Rows that a copy's parameters travel in, so that several tasks take the mean.
SHARES = 16
#: Texts are scored and learned about so many bytes at a time, whatever the size of a batch.
PART_BYTES = 4 << 20
#: Words that the network tells apart.
VOCABULARY = 2_048
#: Words that make up at least one in this many travel to the tasks: no more words than that.
RARE = 1 << 18
#: Stands for the end of a text.
END = np.uint64(1)
SMOOTHING = 0.1


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends of a column of texts, and their number in each text."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for words in words_of(column, TOKENS):
        hashes.append(np.insert(words.hashes, words.first[1:], END))
        counts.append(words.counts() + 1)
    return np.concatenate(hashes), np.concatenate(counts)


def _parts(column: pa.Array) -> Iterator[tuple[int, int]]:
    """First text and number of texts of each part of a column."""
    for low, high in slices(text_buffers(column)[1], PART_BYTES):
        yield low, high - low


def _pieces(counts: np.ndarray) -> np.ndarray:
    """Sizes of the pieces that texts of these sizes are learned in."""
    number = -(-counts // PIECE)
    sizes = np.full(number.sum(), PIECE)
    sizes[np.cumsum(number) - 1] = counts - (number - 1) * PIECE
    return sizes


def word_counts(texts: DataFrame) -> DataFrame:
    """``key, n``: how often each word's hash, and the end of a text, occurs in column ``text``."""
    def count(batches):
        for batch in batches:
            keys, n = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return arrow_stage(texts.select("text"), count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


class Lookup:
    """Whole numbers for some hashes, and ``missing`` for all others."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        order = np.argsort(keys)
        self.keys, self.values, self.missing = keys[order], values[order], missing

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.missing)


class LanguageModel:
    """What the tasks need to score texts, of a bounded size."""

    def __init__(self, counts: DataFrame, vocabulary: int = VOCABULARY):
        """``counts``: a written table of all words' counts."""
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
        self.tokens, kinds = int(total["n"]), int(total["words"])
        common = counts.where(F.col("n") * RARE >= self.tokens).toPandas().sort_values(["n", "key"], ascending=[False, True])
        keys, n = common["key"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
        ends = counts.where(F.col("key") == int(END)).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
        keys, n = np.append(END, keys[keys != END]), np.append(ends, n[keys != END])  # the end always has a number
        self.counts = Lookup(keys, n, -1)
        own = min(vocabulary, len(keys))
        self.numbers = Lookup(keys[:own], np.arange(own), own)
        self.all = self.tokens + SMOOTHING * (kinds + 1)
        self.others = self.all - (n[:own] + SMOOTHING).sum()
        self.network = Network(n[:own] + SMOOTHING, max(self.others, SMOOTHING))

    def fit(self, texts: pa.Array, passes: int = PASSES) -> None:
        """Train the network on whole texts."""
        hashes, counts = _tokens(texts)
        trainer = Trainer(self.network)
        for _ in range(passes if len(counts) else 0):
            trainer.learn(self.numbers(hashes), counts, TRAINING_LANES)

    def fit_all(self, texts: DataFrame) -> None:
        """Go on with every text of column ``text``, each task with its own ones."""
        def learn(batches):
            network, words = deepcopy(self.network), 0
            trainer = Trainer(network, SHARED_RATE)
            for batch in batches:
                for part in _parts(batch.column("text")):
                    hashes, counts = _tokens(batch.column("text").slice(*part))
                    trainer.learn(self.numbers(hashes), _pieces(counts))
                    words += len(hashes)
            if words:
                shares = [x.astype(np.float64).tobytes() for x in np.array_split(network.flat(), SHARES)]
                yield pa.RecordBatch.from_arrays([pa.array(range(SHARES)), pa.array([words] * SHARES), pa.array(shares)],
                                                 ["share", "words", "numbers"])

        def mean(found: pa.Table) -> pa.Table:
            words = found.column("words").to_numpy()
            total = sum(n * np.frombuffer(x.as_py()) for n, x in zip(words, found.column("numbers"), strict=True))
            return pa.table({"share": found.column("share")[:1], "numbers": [(total / words.sum()).tobytes()]})

        shares = (arrow_stage(texts.select("text"), learn, "share bigint, words bigint, numbers binary")
                  .groupBy("share").applyInArrow(mean, "share bigint, numbers binary").collect())
        if shares:
            self.network.load(np.concatenate([np.frombuffer(r["numbers"]) for r in sorted(shares, key=lambda r: r["share"])]))

    def score(self, texts: pa.Array) -> pa.RecordBatch:
        """Per text: words, known words and both models' log10 probabilities but for the rare words' counts.

        Those follow in ``rare``, as each rare word's hash and number of occurrences.
        """
        hashes, counts = _tokens(texts)
        text = np.repeat(np.arange(len(counts)), counts)
        number, known = self.numbers(hashes), self.counts(hashes)
        rare = known < 0
        share = np.where(rare, 0, np.log10(np.maximum(known, 0) + SMOOTHING))
        other = number == self.numbers.missing
        likely = self.network.score(number, counts) / np.log(10) + np.where(other, share - np.log10(max(self.others, SMOOTHING)), 0)
        order = np.lexsort((hashes[rare], text[rare]))
        keys, where = hashes[rare][order], text[rare][order]
        begins = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (where[1:] != where[:-1]))[:len(keys)])
        words = pa.StructArray.from_arrays([pa.array(keys[begins].view(np.int64)),
                                            pa.array(np.diff(np.append(begins, len(keys))))], ["key", "times"])
        sums = [np.bincount(text, x, len(counts)) for x in (~rare & (known > 0), share - np.log10(self.all), likely)]
        return pa.RecordBatch.from_arrays(
            [pa.array(counts), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
             lists(np.searchsorted(where[begins], np.arange(len(counts) + 1)), words)],
            ["n_tokens", "n_known", "base_score", "score", "rare"])


def learn_language(texts: DataFrame, training_texts: int = TRAINING_TEXTS) -> tuple[LanguageModel, DataFrame]:
    """A model of all texts (columns ``id``, ``text``) and the table of their word counts.

    Both learn from every text. The network starts from at most
    ``training_texts`` whole ones, the first in a fixed pseudo-random order, and
    goes on with all if there are more. Which texts share a task then has a
    slight effect on it.
    """
    counts = written(word_counts(texts), "word-counts")
    model = LanguageModel(counts)
    number = max(counts.where(F.col("key") == int(END)).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0], 1)
    order, share = F.xxhash64(F.lit(23), "id", "text"), 2 * training_texts / number
    early = texts if share >= 1 else texts.where(order < int(share * 2 ** 64) - 2 ** 63)
    model.fit(early.orderBy(order).limit(training_texts).select("text").toArrow().column("text").combine_chunks())
    if number > training_texts:
        model.fit_all(texts)
    return model, counts


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10, held_out_fold: int = 0,
                training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each document row.

    A text's tokens are its words between white space, lower-cased from A to Z,
    and one end. ``score`` is the recurrent model's log10 probability of all of
    them, ``base_score`` that of a model of word frequencies, in which a word
    found c times in N training tokens of V kinds has (c + 0.1) / (N + 0.1 (V + 1)).
    ``n_known`` tokens occur in training texts, which are all but those of the
    held-out fold. Null and empty texts consist of an end; a null id is never
    held out; repeated rows count each time; other columns are ignored.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                      (fold(id_col, folds) == held_out_fold).alias("held_out"))
    model, counts = learn_language(own.where("not held_out"), training_texts)

    def score(batches):
        for batch in batches:
            for part in _parts(batch.column("text")):
                found = model.score(batch.column("text").slice(*part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(*part), batch.column("held_out").slice(*part), *found.columns],
                    ["id", "held_out", *found.schema.names])

    scored = written(arrow_stage(own, score, f"id {own.schema['id'].dataType.simpleString()}, held_out boolean, "
                                 "n_tokens bigint, n_known bigint, base_score double, score double, "
                                 "rare array<struct<key: bigint, times: bigint>>")
                     .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.inline("rare")).join(counts, "key", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("more"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("found"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under models of nine tenths of all documents."""
    return score_texts(documents_table(spark, root)).withColumnRenamed("id", "doc_id")
