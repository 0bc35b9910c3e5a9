"""Quality classifier: random-indexing word vectors, pooled per document, and a small neural network.

Every word has a fixed sparse random vector. A word's meaning vector is the sum
of the random vectors of the words that stand near it anywhere in the corpus,
so words used alike get similar vectors without any training. Words share
``BUCKETS`` hashed slots, which bounds the table whatever the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm.labelled import fold, one_label, training_sample
from boxlake.llm.stages import arrow_stage, documents_table, written
from boxlake.llm.words import PIECES, words_of

BUCKETS = 1 << 13
SIZE = 32
REACH = 2
#: Slots summed together; each task sends one row for each block.
BLOCK = 64
#: A document's features: mean and spread of its word vectors, and how alike words one and two apart are.
WIDTH = 2 * SIZE + REACH
TRAINING_ROWS = 20_000


def random_index() -> np.ndarray:
    """One vector for each slot, with eight entries of +1 or -1."""
    draw = np.random.default_rng(11)
    index = np.zeros((BUCKETS, SIZE), np.float32)
    for row in index:
        row[draw.choice(SIZE, 8, replace=False)] = draw.choice((-1, 1), 8)
    return index


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _contexts(batches):
    """Sums of the neighbours' random vectors for each slot, over all texts of a task."""
    index, total = random_index(), np.zeros((SIZE, BUCKETS))
    for batch in batches:
        for words in words_of(batch.column("text"), PIECES):
            own, n = slots(words.hashes), len(words.hashes)
            text = np.repeat(np.arange(len(words.first) - 1), words.counts())
            vectors, near = index[own], np.zeros((n, SIZE), np.float32)
            for j in range(1, min(REACH, n - 1) + 1):
                together = (text[j:] == text[:-j])[:, None]
                near[j:] += vectors[:-j] * together
                near[:-j] += vectors[j:] * together
            for d in range(SIZE):
                total[d] += np.bincount(own, near[:, d], BUCKETS)
    table = np.ascontiguousarray(total.T).reshape(-1, BLOCK * SIZE)
    live = np.flatnonzero(table.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(live), pa.array([table[b].tobytes() for b in live], pa.binary())],
                                     ["block", "sums"])


def _add_up(table: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK * SIZE)
    for sums in table.column("sums"):
        total += np.frombuffer(sums.as_buffer())
    return pa.table({"block": table.column("block")[:1], "sums": pa.array([total.tobytes()], pa.binary())})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit meaning vectors of all slots (a fixed 1 MB), learned from every text of column ``text``.

    The sums are whole numbers, so they don't depend on the order of tasks.
    """
    schema = "block bigint, sums binary"
    blocks = arrow_stage(texts.select("text"), _contexts, schema).groupBy("block").applyInArrow(_add_up, schema)
    table = np.zeros((BUCKETS // BLOCK, BLOCK * SIZE))
    for row in blocks.toLocalIterator():
        table[row["block"]] = np.frombuffer(row["sums"])
    vectors = table.reshape(BUCKETS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Mean and spread of the word vectors of each text, and mean products of near words; zeros without words."""
    def run(batches):
        for batch in batches:
            for words in words_of(batch.column("text"), PIECES):
                n, sums = len(words.hashes), np.zeros((len(words.hashes) + 1, WIDTH))
                found = vectors[slots(words.hashes)]
                alike = np.zeros((n, REACH), np.float32)
                for j in range(1, min(REACH, n - 1) + 1):
                    alike[j:, j - 1] = np.einsum("ij,ij->i", found[j:], found[:-j])
                    alike[:, j - 1] *= np.arange(n) - j >= np.repeat(words.first[:-1], words.counts())
                np.cumsum(np.hstack([found, found ** 2, alike]), axis=0, dtype=np.float64, out=sums[1:])
                mean = np.diff(sums[words.first], axis=0) / np.maximum(words.counts(), 1)[:, None]
                mean[:, SIZE:2 * SIZE] = np.sqrt(np.maximum(mean[:, SIZE:2 * SIZE] - mean[:, :SIZE] ** 2, 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.low, words.high - words.low),
                     pa.array([row.tobytes() for row in mean.astype(np.float32)], pa.binary())], ["id", "vector"])

    return arrow_stage(texts, run, f"id {texts.schema['id'].dataType.simpleString()}, vector binary")


class Network:
    """One hidden layer of tanh units and a logistic output, divided by a fitted temperature."""

    def __init__(self, inputs: int, hidden: int = 24):
        draw = np.random.default_rng(5)
        self.centre, self.scale, self.temperature = np.zeros(inputs), np.ones(inputs), 1.0
        self.weights = [draw.normal(0, inputs ** -0.5, (inputs, hidden)), np.zeros(hidden),
                        draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)]

    def _forward(self, x):
        a, b, c, d = self.weights
        hidden = np.tanh(x @ a + b)
        return hidden, hidden @ c + d[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._forward((x - self.centre) / self.scale)[1] / self.temperature))

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.01, decay: float = 1e-3):
        """Adam over four fifths of the rows; the other fifth sets the temperature.

        With fewer than ten rows, or a single label, the output is the label's share.
        """
        if len(y) < 10 or y.min() == y.max():
            share = (y.sum() + 0.5) / (len(y) + 1)
            self.weights[2][:], self.weights[3][0] = 0, np.log(share / (1 - share))
            return self
        self.centre, self.scale = x.mean(0), x.std(0) + 1e-6
        x, aside = (x - self.centre) / self.scale, np.arange(len(y)) % 5 == 4
        inputs, wanted = x[~aside], y[~aside]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            hidden, out = self._forward(inputs)
            error = (1 / (1 + np.exp(-out)) - wanted) / len(wanted)
            back = np.outer(error, self.weights[2]) * (1 - hidden ** 2)
            slopes = [inputs.T @ back, back.sum(0), hidden.T @ error, np.array([error.sum()])]
            for w, m, v, g in zip(self.weights, first, second, slopes, strict=True):
                g = g + decay * w * (w.ndim == 2)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        out, wanted = self._forward(x[aside])[1], y[aside]
        grid = np.geomspace(0.5, 5, 40)
        losses = [np.mean(np.logaddexp(0, -np.where(wanted == 1, out, -out) / t)) for t in grid]
        self.temperature = float(grid[int(np.argmin(losses))])
        return self


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", folds: int = 5, held_out_fold: int = 0,
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``id, held_out, score`` for each document row: the probability of a good label.

    Word vectors come from all texts, without labels. The network sees at most
    ``training_rows`` labelled rows, none of the held-out fold. Null and empty
    texts score as a text without words; repeated rows score alike; a null id is
    never held out. Other columns are ignored.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vectors = written(pooled(own, word_vectors(own)), "document-vectors").withColumn(
        "held_out", fold("id", folds) == held_out_fold)
    sample = training_sample(vectors.where("not held_out"), one_label(labels, id_col, label_col), training_rows)
    x = np.frombuffer(b"".join(sample["vector"]), np.float32).reshape(-1, WIDTH).astype(float)
    network = Network(WIDTH).fit(x, sample["label"].to_numpy(float))

    def score(batches):
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float32).reshape(-1, WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(network.probability(x))],
                ["id", "held_out", "score"])

    kind = own.schema["id"].dataType.simpleString()
    return arrow_stage(vectors, score, f"id {kind}, held_out boolean, score double")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, judged by its words."""
    scored = score_quality(documents_table(spark, root), documents_table(spark, root, "labels"))
    return scored.select(F.col("id").alias("doc_id"), "held_out", "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
