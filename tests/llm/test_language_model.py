"""The language models on small made-up texts with odd rows."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from boxlake.llm import gated_network, language_model

SCHEMA = "doc_id long, text string, score string, rare long, id long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def network(draw, words=9):
    net = gated_network.Network(np.sort(draw.random(words))[::-1] + 0.1, 0.5, 4)
    net.parts = {k: v + draw.normal(0, 0.3, v.shape).astype(np.float32) for k, v in net.parts.items()}
    return net


def test_slopes_equal_differences():
    draw = np.random.default_rng(0)
    net, counts = network(draw), np.array([7, 5, 3])
    words = draw.integers(0, 10, 15)
    words[np.cumsum(counts) - 1] = 2
    trainer = gated_network.Trainer(net)
    trainer._climb = lambda slopes: slopes_found.update(slopes)
    slopes_found = {}
    trainer.learn(words, counts)
    assert set(slopes_found) == set(net.parts)
    for name, part in net.parts.items():
        for at in list(np.ndindex(part.shape))[::7]:
            here, ends = part[at], []
            for step in (0.01, -0.01):
                part[at] = here + step
                ends.append(net.score(words, counts).mean())
            part[at] = here
            assert abs((ends[0] - ends[1]) / 0.02 - slopes_found[name][at]) < 1e-4


def test_state_is_carried_and_texts_stay_apart(monkeypatch):
    draw = np.random.default_rng(1)
    net, counts = network(draw), np.array([40, 1, 9, 30])
    words = draw.integers(0, 10, 80)
    words[np.cumsum(counts) - 1] = 0
    whole = net.score(words, counts)
    monkeypatch.setattr(gated_network.Network.windows, "__defaults__", (7,))
    assert np.allclose(net.score(words, counts), whole, atol=1e-5)
    alone = [net.score(w, np.array([len(w)])) for w in np.split(words, np.cumsum(counts)[:-1])]
    assert np.allclose(np.concatenate(alone), whole, atol=1e-5)


def test_chances_sum_to_one():
    net = network(np.random.default_rng(2))
    state = np.full((10, 4), 0.3, np.float32)
    assert abs(np.exp(net.outputs(state, np.arange(10))).sum() - 1) < 1e-5


def test_network_learns_from_every_text(spark):
    texts = spark.createDataFrame([(i, f"only{i} here") for i in range(60)], "id long, text string").repartition(3)
    model, counts = language_model.learn_language(texts, training_texts=5)
    untrained = language_model.LanguageModel(counts).network.parts["read"]
    changed = (model.network.parts["read"] != untrained).any(1)
    assert len(changed) == 63 and changed[:62].all()  # the end, 61 words, and no other word


def test_long_texts_are_learned_whole():
    sizes = language_model._pieces(np.array([1, 4_096, 4_097, 10_000]))
    assert sizes.tolist() == [1, 4_096, 4_096, 1, 4_096, 4_096, 1_808]


def test_scores_of_odd_texts(spark):
    draw = random.Random(5)
    kinds = [[f"{a}{b}" for b in range(40)] for a in ("Ka", "lö")]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=draw.randrange(1, 80)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, " \n"), (None, "ka1 ka2"), (3, "unseen"), (3, "unseen"), (404, "word " * 30_000)]
    table = spark.createDataFrame([(i, t, "s", 1, 2) for i, t in rows], SCHEMA).repartition(3)
    found = language_model.score_texts(table, training_texts=300).collect()
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None]) for i, t in rows]
    counts = Counter(w for i, words in texts if i is None or crc32(str(i).encode()) % 10 for w in words)
    total = sum(counts.values())
    want = sorted((i or -1, len(words), sum(counts[w] > 0 for w in words), total,
                   round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words), 6))
                  for i, words in texts)
    assert sorted((r["id"] or -1, r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6))
                  for r in found) == want
    assert all(r["held_out"] == (r["id"] is not None and crc32(str(r["id"]).encode()) % 10 == 0) for r in found)
    held_out = [r for r in found if r["held_out"] and r["n_tokens"] < 100]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)  # words of a text are of one kind
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
