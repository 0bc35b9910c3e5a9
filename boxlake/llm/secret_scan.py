"""Secrets in texts: known forms by pattern, and random strings by how badly a tokenizer compresses them.

A byte-pair vocabulary covers ordinary words, names and identifiers with few
tokens of several characters. Keys and passwords fall apart into tokens of one
or two characters.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm.spans import SPANS, count_of, listed
from boxlake.llm.stages import arrow_stage, documents_table
from boxlake.llm.words import characters, lists, words_of

#: Kinds in the order in which they are listed where they begin together.
KINDS = ["assign", "access", "hex", "random"]
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Characters of candidate strings, and the least length tested.
CANDIDATE = np.isin(np.arange(256), np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8))
LEAST_LENGTH = 20
#: Random letters and digits give about 1.5 characters a token; words and identifiers 2.5 and more.
MOST_PER_TOKEN = 2.0
#: What stands between separators.
PART = re.compile(r"[A-Za-z0-9]+")
#: Not secrets: digests of the usual lengths (MD5 to SHA-512), UUIDs, numbers, and short groups of letters without a digit.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+|(?![^0-9]*[a-z]{8})[^0-9]+)", re.I)
#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def tokenizer(ranks: bytes):
    """A tokenizer from the text of a rank file, built once in each worker."""
    import tiktoken
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def find_secrets(docs: DataFrame, ranks: bytes, text_col: str = "text", spans_col: str = "secrets",
                 most_per_token: float = MOST_PER_TOKEN) -> DataFrame:
    """Add the character ranges of secrets in each whole text, by begin and then kind.

    ``assign``: a value of 8 or more characters given to a password, secret,
    token or API key; ``access``: cloud access key ids; ``hex``: 32 or more hex
    digits; ``random``: other strings with at most ``most_per_token`` characters
    a token that are no known digest or identifier. Where ordinary words are
    joined to such a string by separators, only the string itself is listed.
    ``ranks`` is the content of a tiktoken rank file. Null and empty texts have no secrets. Other columns
    pass through; one named like the new column is replaced.
    """
    rest = docs.drop(spans_col)
    names = [*rest.columns, spans_col]

    def patterns(text: str):
        lower = text.lower()
        if any(k in lower for k in KEYWORDS):
            yield from ((m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8)
        if "AKIA" in text:
            yield from ((m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16)

    def falls_apart(value: str) -> bool:
        return len(value) <= most_per_token * len(tokenizer(ranks).encode_ordinary(value))

    def random_strings(value: str, free):
        """The whole string if it is random, or else its random stretches between ordinary words."""
        if free(0, len(value)) and not KNOWN.fullmatch(value) and falls_apart(value):
            yield 0, len(value)
            return
        begin = end = 0
        for part in [*PART.finditer(value), None]:
            if part and free(*part.span()) and falls_apart(part[0]):
                begin, end = begin if end else part.start(), part.end()
                continue
            if end - begin >= LEAST_LENGTH and not KNOWN.fullmatch(value, begin, end) and falls_apart(value[begin:end]):
                yield begin, end
            begin = end = 0

    def run(batches):
        for batch in batches:
            texts = batch.column(names.index(text_col))
            for words in words_of(texts, CANDIDATE, fold=False):
                found = [sorted(patterns(t.as_py() or "")) for t in texts.slice(words.low, words.high - words.low)]
                chars = characters(words.data)
                for i in np.flatnonzero(words.end - words.start >= LEAST_LENGTH):
                    text = int(np.searchsorted(words.first, i, "right")) - 1
                    value = words.data[words.start[i]:words.end[i]].tobytes().decode()
                    begin = int(chars[words.start[i]] - chars[words.offsets[text]])
                    own = [(begin + m.start(), 2, begin + m.end()) for m in HEX.finditer(value)]
                    taken = own + [(a, k, b) for a, k, b in found[text] if a < begin + len(value) and b > begin]
                    found[text] += own + [(begin + a, 3, begin + b) for a, b in random_strings(
                        value, lambda a, b: not any(x < begin + b and y > begin + a for x, _, y in taken))]
                flat = [s for one in found for s in sorted(one)]
                spans = pa.StructArray.from_arrays(
                    [pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([a for a, _, _ in flat], pa.int64()),
                     pa.array([b for _, _, b in flat], pa.int64())], ["kind", "begin", "end"])
                kept = [c.slice(words.low, words.high - words.low) for c in batch.columns]
                yield pa.RecordBatch.from_arrays(
                    [*kept, lists(np.cumsum([0, *map(len, found)]), spans)], names)

    return arrow_stage(rest, run, rest.withColumn(spans_col, F.array().cast(SPANS)).schema)


def secret_spans(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Where each document holds secrets. ``ranks_file``: default byte_bpe_50k.tiktoken in $TOKENIZER_DIR."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        found = find_secrets(documents_table(spark, root).select("doc_id", "text"), file.read())
    base = KINDS[:3]
    return found.select(
        "doc_id", *(count_of("secrets", kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed("secrets", base), 256).alias("base_sha256"), listed("secrets").alias("spans"))
