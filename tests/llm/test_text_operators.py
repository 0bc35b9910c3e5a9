"""Text operators on small invented texts with odd rows, against plain single-process versions.

All texts, addresses, numbers and keys here are made up for the tests.
"""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from boxlake.llm import (boosted_trees, decontaminate, license_scan, near_duplicates, packing, personal_data,
                         quality_model, quality_rules, repeated_passages, secret_scan, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gram string, row long"
DRAW = random.Random(3)
VOCABULARY = ["".join(DRAW.choice(["ka", "lo", "mi", "ru", "te", "só", "vä"]) for _ in range(3)) for _ in range(300)]


def prose(n):
    return " ".join(DRAW.choice(VOCABULARY) for _ in range(n))


PASSAGE, ITEM, COPIED = prose(60), prose(30), prose(200)
EDITED = COPIED.replace(COPIED.split()[100], "changed", 1)
TEXTS = [None, "", " \n\t", "One", PASSAGE, prose(80) + " " + PASSAGE + " " + prose(90), COPIED, EDITED, COPIED.replace("k", "K"),
         prose(40) + " " + ITEM + " " + prose(9), "word " * 30_000, "7" * 40_000, prose(300), prose(300)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls everywhere, a repeated row, a repeated id, and columns named like the operators' own."""
    rows = [(i, t, "xx", "s1" if i % 2 else None, None, "extra", 5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[12], (12, prose(70), None, None, 1, None, None),
                                  (None, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(14)] + [(None, 1, 1), (3, None, None), (3, 1, 1)],
                                 "doc_id long, quality int, toxic int")


def test_near_duplicates_share_a_group(docs, empty):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    group = {r["id"]: r["group"] for r in rows}
    assert group[6] == group[7] == group[8]
    assert len({group[i] for i in (None, 0, 1, 2, 3, 4, 5, 6, 9, 10, 11, 13)}) == 12
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_signatures_estimate_weighted_jaccard():
    draw = np.random.default_rng(1)
    shingles = draw.integers(1, 2 ** 63, 80, dtype=np.uint64)
    a, b = draw.integers(1, 6, 80), draw.integers(1, 9, 80)
    wanted = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    text = np.repeat([0, 1], 80)
    agree = [np.mean(np.equal(*near_duplicates.bag_signatures(
        text, np.tile(near_duplicates.mix(shingles + np.uint64(i)), 2), np.concatenate([a, b]), 2))) for i in range(100)]
    assert abs(np.mean(agree) - wanted) < 0.015


def test_repeated_passages(docs, empty):
    rows = {r["id"]: r for r in repeated_passages.repeated_passages(docs.dropDuplicates(["doc_id"])).collect()}
    assert rows[4]["group"] == rows[5]["group"] and rows[4]["passages"] and rows[5]["passages"]
    assert not rows[13]["passages"] and not rows[None]["passages"] and not rows[9]["passages"]
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_passages_have_true_ends_and_may_be_edited(spark):
    """Copies of exactly 50 words, and of 60 with one changed in the middle; one shared sentence joins nothing."""
    exact, edited, sentence = prose(50), prose(60).split(), prose(25)
    changed = " ".join([*edited[:30], "changed", *edited[31:]])
    texts = [f"{prose(70)} before{i} {t} after{i} {prose(70)}"
             for i, t in enumerate((exact, exact, " ".join(edited), changed, sentence, sentence))]
    rows = repeated_passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["id"]: [(p["end"] - p["begin"], p["keep"]) for p in r["passages"]] for r in rows}
    assert found == {0: [(50, True)], 1: [(50, False)], 2: [(60, True)], 3: [(60, False)], 4: [], 5: []}
    group = {r["id"]: r["group"] for r in rows}
    assert group[0] == group[1] and group[2] == group[3] and len(set(group.values())) == 4


def test_passages_are_found_among_texts_that_share_only_their_sentences(spark):
    """All parts of an edited passage also stand apart in the first and the last text, which share no passage with it."""
    passage = prose(60).split()
    edited = [[*passage[:30], word, *passage[31:]] for word in ("before", "after")]
    parts = [" ".join(p[i:i + 30]) for p in edited for i in (0, 15, 30)]
    apart = [" ".join(f"{prose(80)} {part}" for part in parts) for _ in range(2)]
    copies = [f"{prose(80)} {' '.join(p)} {prose(80)}" for p in edited]
    texts = [apart[0], *copies, apart[1]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = {r["id"]: r for r in repeated_passages.repeated_passages(rows).collect()}
    assert {i: [(p["begin"], p["end"], p["keep"]) for p in r["passages"]] for i, r in rows.items()} == {
        0: [], 1: [(80, 140, True)], 2: [(80, 140, False)], 3: []}
    assert rows[1]["group"] == rows[2]["group"] and len({r["group"] for r in rows.values()}) == 3


def test_copies_go_as_a_whole(spark):
    """Of equal texts the first is kept; what it shares with an earlier text goes from it as well."""
    shared, own = prose(60), prose(70)
    texts = [f"{prose(80)} {shared} {prose(80)}", *[f"{own} {shared}"] * 3, *[prose(49)] * 2]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = {r["id"]: r for r in repeated_passages.repeated_passages(rows).collect()}
    found = {i: [(p["begin"], p["end"], p["keep"]) for p in r["passages"]] for i, r in rows.items()}
    assert found == {0: [(80, 140, True)], 1: [(0, 70, True), (70, 130, False)], 2: [(0, 130, False)], 3: [(0, 130, False)], 4: [], 5: []}
    assert len({rows[i]["group"] for i in range(4)}) == 1 and len({r["group"] for r in rows.values()}) == 3


def test_contamination(spark, docs, empty):
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, "one"), (3, None), (None, ITEM), (4, "")],
                                  "item_id long, text string")
    rows = decontaminate.contamination(docs, items).collect()
    assert len(rows) == docs.count()
    found = {r["id"]: r for r in rows}
    assert found[9]["items"] == ["1"]
    assert (found[9]["runs"][0]["begin"], max(r["end"] for r in found[9]["runs"])) == (40, 70)
    assert found[3]["items"] == ["2"] and not found[13]["runs"] and not found[None]["runs"]
    assert decontaminate.contamination(empty, items).count() == 0
    assert not any(r["runs"] for r in decontaminate.contamination(docs, items.limit(0)).collect())


def test_packing_places_every_character_once(docs, empty):
    rows = packing.pack(docs, capacity=1000).toPandas()
    assert rows["length"].sum() == sum(len(r["text"] or "") for r in docs.collect())
    for _, one in rows.sort_values("at").groupby("sequence"):
        assert one["at"].tolist() == [0, *one["length"].cumsum()[:-1]] and one["length"].sum() <= 1000
    assert packing.pack(empty).count() == 0
    assert packing.best_fit([6, 5, 4, 3], [0, 1, 0, 2], [-1] * 4, 10) == [(0, 0), (1, 0), (1, 5), (0, 6)]


def test_near_duplicates_are_packed_apart(spark):
    """Near copies from different sources, two of them with one id, and equal texts without words."""
    texts = [COPIED, EDITED, COPIED.replace("k", "K"), "?!", "?!", prose(50), None]
    rows = spark.createDataFrame([(min(i, 1), t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    packed = packing.pack_apart(rows).toPandas()
    assert len(packed) == len(texts) and packed["length"].sum() == sum(len(t or "") for t in texts)
    copies = packed[packed["length"].isin([len(COPIED), len(EDITED)])]
    assert len(copies) == copies["sequence"].nunique() == 3
    assert packed[packed["length"] == 2]["sequence"].nunique() == 2


def test_personal_data(spark, docs, empty):
    text = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1 or 4111 1111 1111 1111 +49 (0) 123-456-789 call 555-123-4567"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    spans = [(s["kind"], text[s["begin"]:s["end"]]) for s in found.first()["personal_data"]]
    assert [s for s in spans if s[0] != "personal"] == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+49 (0) 123-456-789")]
    assert ("personal", "555-123-4567") in spans
    assert personal_data.mask_personal_data(found).first()["text"].startswith("[email][email] [ip].[ip] 999")
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(empty).count() == 0


def test_ip_parts_may_be_zero(spark):
    wanted = ["0.0.0.0", "10.0.0.1", "127.0.0.1", "1.2.3.00", "001.2.3.0255"]
    text = " and ".join([*wanted, "10.0.0.256", "0.0.0.00999"])
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s["begin"]:s["end"]] for s in found["personal_data"] if s["kind"] == "ip"] == wanted


def test_secrets(spark, docs, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    text = "é Token: 'abcdefgh1' AKIA0123456789AB " + "0a" * 20 + " q7Zx9KpL2vW8nR4tYb6M internationalization_of_words"
    found = secret_scan.find_secrets(spark.createDataFrame([(text,)], "text string"), ranks).first()["secrets"]
    assert [(s["kind"], text[s["begin"]:s["end"]]) for s in found] == [
        ("assign", "Token: 'abcdefgh1"), ("access", "AKIA0123456789AB"), ("hex", "0a" * 20),
        ("random", "q7Zx9KpL2vW8nR4tYb6M")]
    assert secret_scan.find_secrets(docs, ranks).count() == docs.count()
    assert secret_scan.find_secrets(empty, ranks).count() == 0


def test_keys_joined_to_words(spark):
    """Random keys, made up here, behind a path of ordinary words and without a digit."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    keys = ["q7Zx9KpL2vW8nR4tYb6MfG3h", "qZxKpLvWnRtYbMfGhJcDsXwQ"]
    texts = [before + key for key in keys for before in ("", "/download/documents/reports/", "com/account/settings/invitation/")]
    texts += ["internationalization_of_words", "/download/documents/reports/", "a-b-c-d-e-f-g-h-i-j-k-l"]
    rows = secret_scan.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"), ranks).collect()
    found = [[r["text"][s["begin"]:s["end"]] for s in r["secrets"]] for r in rows]
    assert all(len(f) == 1 and f[0].endswith(k) for f, k in zip(found, [k for k in keys for _ in range(3)]))
    assert found[6:] == [[], [], []]


def test_licenses(spark, docs, empty):
    texts = spark.createDataFrame([("Released under the MIT License. CC BY-NC",), ("GNU General Public License v3",)], "text string")
    found = [[(d["label"], d["begin"]) for d in r["licenses"]] for r in license_scan.scan_licenses(texts).collect()]
    assert {("mit", 1), ("cc-by-nc", 5)} <= set(found[0])
    assert license_scan.scan_licenses(docs).count() == docs.count() and license_scan.scan_licenses(empty).count() == 0


def test_license_statements_stand_alone(spark):
    """A statement is found without any other word that speaks of licenses, however its words are set apart."""
    texts = [f"This work is {how} the{gap}GPL{gap}version 3" for gap in (" ", "\n", "\t* ")
             for how in (f"governed{gap}by", f"subject{gap}to", f"covered{gap}by", f"released{gap}under")]
    found = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[d["label"] for d in r["licenses"]] for r in found] == [["gpl-3"]] * len(texts)


def test_texts_with_very_many_licenses(spark):
    """Each of 50,000 lines is found at its place, and statements across the ends of blocks are found once and whole."""
    lines = spark.createDataFrame([("All rights reserved.\n" * 50_000,)], "text string")
    found = license_scan.scan_licenses(lines).first()["licenses"]
    assert [(d["begin"], d["end"]) for d in found] == [(3 * i, 3 * i + 3) for i in range(50_000)]
    statement = "released under the terms of the GNU General Public License version 3"
    texts = [(n, "word " * n + statement + " word" * 300) for n in range(230, 300, 3)]
    rows = license_scan.scan_licenses(spark.createDataFrame(texts, "n long, text string")).collect()
    assert [[(d["label"], d["begin"], d["end"]) for d in r["licenses"]] for r in rows] == [[("gpl-3", n, n + 12)] for n, _ in texts]


def test_statistics_match_plain_counts(docs):
    for row, text in zip(quality_rules.document_statistics(docs).collect(), docs.select("text").collect(), strict=True):
        words = re.findall(r"[^ \t-\r]+", text[0] or "")
        triples = list(zip(words, words[1:], words[2:]))
        seen = {t for t in triples if len(words) < 5000 and triples.count(t) > 1} if len(words) < 5000 else set(triples)
        repeated = {i + j for i, t in enumerate(triples) if t in seen for j in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))


def test_trees_learn_and_stay_monotonic():
    draw = np.random.default_rng(2)
    x = draw.random((3000, 2))
    forest = boosted_trees.fit(x, (x[:, 0] + 0.2 * draw.random(3000) < 0.6).astype(float), np.array([-1, 0]))
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], 1)
    scores = forest.probability(grid)
    assert (np.diff(scores) <= 1e-12).all() and scores[0] > 0.9 > 0.1 > scores[-1]


def test_scores_on_odd_rows(docs, empty, labels):
    for table in (docs, empty):
        assert quality_rules.judge_quality(table, labels).where("score between 0 and 1").count() == table.count()
        assert quality_model.score_quality(table, labels).where("score between 0 and 1").count() == table.count()
        tagger = toxicity.learn_tagger(table, labels)
        assert toxicity.tag_toxicity(table, tagger).where("toxicity between 0 and 1").count() == table.count()


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(0)
    tagger = toxicity.Tagger(np.array([5], np.uint64), np.array([2.0, -1.0]), draw.normal(size=(2, 2)))
    known, opens = draw.integers(0, 2, (1, 9)), np.isin(np.arange(9), [0, 4, 5])
    _, ahead, behind = tagger.forward_backward(known, opens)
    total, toxic = 0, np.zeros(9)
    for tags in itertools.product((0, 1), repeat=9):
        weight = np.exp(sum((tagger.weights[1] + (tagger.weights[0] if known[0, i] == 0 else 0)) * tags[i]
                            + (0 if opens[i] else tagger.transitions[tags[i - 1], tags[i]]) for i in range(9)))
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert np.allclose((ahead * behind)[:, 1] / (ahead * behind).sum(1), toxic / total)


def test_held_out_accuracy(spark, sf01):
    marks = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    for scores, label, least in ((quality_model.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.95)):
        judged = scores(spark, sf01).where("held_out").join(marks, "doc_id")
        assert judged.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, empty, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for table in (docs, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, str(tmp_path))
            assert table.columns == docs.columns
        corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path)).collect()
