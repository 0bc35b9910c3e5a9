"""Collocations of small made-up texts with odd rows, against a plain version."""

import random
import re
from collections import Counter, defaultdict

import pytest

from boxlake.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, size long, f string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    """Count every phrase of every text, then apply the rules one by one."""
    counts, out = defaultdict(Counter), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found, held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, set()
        for p, a in found.items():
            held |= {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i:i + k]]}
        rows = []
        for p in set(found) - held:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [15, 2000])
def test_equals_counting_every_phrase(spark, top):
    draw = random.Random(4)
    words = ["new", "york", "city", "hall", "of", "the", "Zürich", "ÉTÉ", "a", "b-c", "x"]

    def text(n):
        return "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(n))

    copied = text(400)
    rows = [(text(draw.randrange(60)), draw.choice(["en", "de", None, "und"])) for _ in range(200)]
    rows += [(copied, "en")] * 40 + [(text(5) + copied + text(5), "de")] * 10
    rows += [(None, "en"), ("", "en"), (" \t.\n", "fr"), ("word " * 30_000, "es"), ("New York" * 9, None)]
    table = spark.createDataFrame([(i, t, lang, "p", 1, "f") for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = collocations.collocations(table.repartition(3), least=10, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 10, top)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
