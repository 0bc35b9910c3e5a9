"""Personal data in texts: fixed forms by pattern, and further spans by weak supervision.

Candidate spans beyond the fixed forms get votes from several labelers: their
shape, lists of titles and names, and the words around them. Expectation-
maximisation estimates from the votes alone how reliable each labeler is, and a
span classifier is trained on the resulting probabilities. Everything that
touches texts is a Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm.spans import MATCHES, SPANS, count_of, listed, matches
from boxlake.llm.stages import documents_table, written

#: The fixed forms in the order in which they are listed where they begin together. Possessive
#: repeats and the look-behinds keep long runs of digits or letters from being tried again and again.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "personal"]

#: Candidates: titled names, numbers in groups, and addresses spelled out.
CANDIDATE = (r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? \p{Lu}\p{L}++(?: \p{Lu}\p{L}++)?+"
             r"|(?<![0-9A-Za-z.+-])\(?[0-9]{2,4}\)?[ .-][0-9]{2,4}[ .-][0-9]{3,4}(?![0-9A-Za-z-])"
             r"|\b[A-Za-z0-9._-]{2,64}+ (?:at|\(at\)|\[at\]) [A-Za-z0-9-]{2,63}+ (?:dot|\(dot\)|\[dot\]) [a-z]{2,6}\b")
#: Each labeler looks at the candidate (v) or at the 40 characters before (b) or after (a) it, and votes yes (1) or no (-1).
LABELERS = [
    ("v", r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$", 1),
    ("v", r"(?i)[ (\[]at[ )\]].*[ (\[]dot[ )\]]", 1),
    ("v", r"^(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\b", 1),
    ("v", r"\b(?:James|Mary|John|Anna|Maria|Peter|Paul|Hans|Klaus|Pierre|Marie|Jean|Carlos|Juan|Carmen|Smith|Müller)\b", 1),
    ("b", r"(?i)\b(?:call|phone|tel|telefon|téléphone|teléfono|fax|mobile|contact|reach|ssn|social security|passport|"
          r"mail|born|patient|customer|name)\b[^.]*$", 1),
    ("b", r"(?i)\b(?:version|release|page|pages|vol|no|isbn|issn|chapter|figure|table|score|price)\b[^.]*$", -1),
    ("v", r"^(?:19|20)[0-9]{2}[ .-](?:0?[1-9]|1[0-2])[ .-]", -1),
    ("a", r"^ ?(?:%|€|\$|km|kg|cm|mm|usd|eur)", -1),
]


def luhn(digits: F.Column) -> F.Column:
    """Whether a string of digits has a valid check digit."""
    def add(total, i):
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _digits(value: F.Column) -> F.Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _when_near(text: F.Column, clue: F.Column, pattern: str) -> F.Column:
    """Matches of a pattern, sought only in texts with a clue that is cheap to find."""
    return F.when(clue, matches(text, pattern)).otherwise(F.array().cast(MATCHES))


def fixed_forms(text: F.Column) -> F.Column:
    """Emails, IP addresses, card numbers and phone numbers of a text, by begin and then kind."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    tests = {
        "email": (F.contains(text, F.lit("@")), EMAIL, lambda v: F.lit(True)),
        "ip": (F.rlike(text, F.lit(r"[0-9]\.[0-9]")), IP, lambda v: F.rlike(v, F.lit(rf"^{part}(?:\.{part}){{3}}$"))),
        "card": (F.rlike(text, F.lit(r"[0-9](?:[\x20-]?[0-9]){11}")), CARD,
                 lambda v: F.when(F.length(_digits(v)).between(12, 19), luhn(_digits(v))).otherwise(False)),
        "phone": (F.contains(text, F.lit("+")), PHONE, lambda v: F.length(_digits(v)).between(9, 15)),
    }

    def of_kind(order, clue, pattern, test):
        kept = F.filter(_when_near(text, clue, pattern), lambda m: test(m["value"]))
        return F.transform(kept, lambda m: F.struct(
            m["begin"].alias("begin"), F.lit(order).alias("order"), m["end"].alias("end")))

    return F.array_sort(F.concat(*(of_kind(i, *test) for i, test in enumerate(tests.values()))))


def votes(text: F.Column, match: F.Column) -> F.Column:
    """Every labeler's vote on a candidate: 1, -1, or 0 for none."""
    begin, end = match["begin"].cast("int"), match["end"].cast("int")
    seen = {"v": match["value"], "b": F.substr(text, F.greatest(begin - 39, F.lit(1)), F.least(begin, F.lit(40))),
            "a": F.substr(text, end + 1, F.lit(40))}
    return F.array(*(F.when(F.rlike(seen[where], F.lit(pattern)), vote).otherwise(0)
                     for where, pattern, vote in LABELERS))


def reliabilities(counts: list[tuple[list[int], int]], rounds: int = 50) -> list[float]:
    """Probability that each pattern of votes marks personal data, by expectation-maximisation.

    A labeler is right with a probability of its own whenever it votes. It
    starts at 0.8, with a prior worth ten votes. ``counts`` has one entry for each
    pattern of votes found in the corpus, at most 2 ** labelers.
    """
    right, share = [0.8] * len(LABELERS), 0.5
    chances = []
    for _ in range(rounds):
        chances = []
        for pattern, _ in counts:
            odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(pattern, right, strict=True))
            chances.append(1 / (1 + math.exp(-odds)))
        for i in range(len(right)):
            agree = sum(n * (p if pattern[i] > 0 else 1 - p) for (pattern, n), p in zip(counts, chances, strict=True) if pattern[i])
            cast = sum(n for pattern, n in counts if pattern[i])
            right[i] = min(0.99, max(0.51, (agree + 8) / (cast + 10)))
        share = (sum(n * p for (_, n), p in zip(counts, chances, strict=True)) + 1) / (sum(n for _, n in counts) + 2)
    return chances


def span_classifier(counts: list[tuple[list[int], int]], steps: int = 300) -> list[float]:
    """Weights of a logistic classifier over the votes, trained on the estimated probabilities; the last is the offset."""
    chances, weights = reliabilities(counts), [0.0] * (len(LABELERS) + 1)
    total = sum(n for _, n in counts) or 1
    for _ in range(steps):
        slopes = [-0.001 * w for w in weights]
        for (pattern, n), wanted in zip(counts, chances, strict=True):
            error = wanted - 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, [*pattern, 1], strict=True))))
            for i, v in enumerate([*pattern, 1]):
                slopes[i] += error * v * n / total
        weights = [w + 2 * s for w, s in zip(weights, slopes, strict=True)]
    return weights


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """Add the character ranges of personal data in each whole text, by begin and then kind.

    ``email``, ``ip``, ``card`` (12 to 19 digits with a valid check digit) and
    ``phone`` (9 to 15 digits after a plus) are always listed; ``personal`` spans
    are those that the span classifier accepts and no fixed form overlaps. Null
    and empty texts have none. Other columns pass through; one named like the
    new column is replaced. Repeated rows are treated alike.
    """
    rest = docs.drop(spans_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    clue = F.rlike(text, F.lit(r"[0-9]{2}\)?[ .-][0-9]|(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora?)\.? |dot[)\] ]"))
    voted = F.transform(_when_near(text, clue, CANDIDATE), lambda m: F.struct(
        m["begin"].alias("begin"), F.lit(len(BASE_KINDS)).alias("order"), m["end"].alias("end"), votes(text, m).alias("votes")))
    marked = written(rest.select(F.struct(*(F.col(f"`{c}`") for c in rest.columns)).alias("row"), fixed_forms(text).alias("fixed"), voted.alias("maybe")),
                     "personal-data")
    counts = [(list(r["votes"]), r["count"]) for r in marked.select(F.explode("maybe.votes").alias("votes"))
              .groupBy("votes").count().orderBy("votes").collect()]
    weights = span_classifier(counts)

    def accepted(m):
        score = sum((F.lit(w) * m["votes"][i] for i, w in enumerate(weights[:-1])), F.lit(weights[-1]))
        return (score > 0) & ~F.exists("fixed", lambda f: (f["begin"] < m["end"]) & (f["end"] > m["begin"]))

    more = F.transform(F.filter("maybe", accepted), lambda m: F.struct(
        m["begin"].alias("begin"), m["order"].alias("order"), m["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat("fixed", more)), lambda s: F.struct(
        names[s["order"]].alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"))).cast(SPANS)
    return marked.select("row.*", spans.alias(spans_col))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(documents_table(spark, root).select("doc_id", "text"))
    return found.select(
        "doc_id", *(count_of("personal_data", kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed("personal_data", BASE_KINDS), 256).alias("base_sha256"), listed("personal_data").alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """Replace each listed range of the text by its kind in brackets; of overlapping ranges, the first counts."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state, span):
        gap = F.substr(F.col(text_col), (state["at"] + 1).cast("int"), (span["begin"] - state["at"]).cast("int"))
        parts = F.concat(state["parts"], F.array(gap, F.concat(F.lit("["), span["kind"], F.lit("]"))))
        fits = span["begin"] >= state["at"]
        return F.struct(F.when(fits, span["end"]).otherwise(F.greatest(state["at"], span["end"])).alias("at"),
                        F.when(fits, parts).otherwise(state["parts"]).alias("parts"))

    masked = F.aggregate(spans_col, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substr(F.col(text_col), (s["at"] + 1).cast("int"))))
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, masked).otherwise(F.col(text_col)))
