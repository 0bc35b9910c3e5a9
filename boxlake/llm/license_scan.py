"""License statements in texts, by ordered signature rules.

A rule is a regular expression over a text's lower-case words, joined by single
spaces. It runs only on texts that contain its keyword. Where one detection
lies within another, the one of higher priority stays; equal priorities keep
the longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.llm.spans import matches
from boxlake.llm.stages import documents_table

#: Phrases that are always reported: words and label.
PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]

#: How licenses are named: label, keyword that any such name contains, and pattern over words.
NAMES = [
    ("mit", "mit", "mit|expat"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-2", "general public", "(?:gnu )?general public license(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version| v)? ?v?3(?: 0)?"),
    ("gpl-3", "general public", "(?:gnu )?general public license(?: version| v)? ?v?3(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl", "general public", "(?:gnu )?general public license"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?v?2 1"),
    ("lgpl-2.1", "general public", "(?:gnu )?(?:lesser|library) general public license(?: version| v)? ?v?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?v?3(?: 0)?"),
    ("lgpl-3", "general public", "(?:gnu )?lesser general public license(?: version| v)? ?v?3(?: 0)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version| v)? ?v?3(?: 0)?"),
    ("agpl-3", "affero", "(?:gnu )?affero general public license(?: version| v)? ?v?3(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("mpl-2", "mpl", "mpl(?: version| v)? ?2(?: 0)?"),
    ("mpl-2", "mozilla", "mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? ?1 1"),
    ("epl-2", "eclipse", "eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("cddl", "common development", "common development and distribution license(?: 1 [01])?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost-1", "boost", "boost(?: software)?(?: license)?(?: version)?(?: 1(?: 0)?)?"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("artistic", "artistic", "(?:perl )?artistic"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("python-2", "python", "python(?: software foundation)?(?: license)?(?: version)?(?: 2(?: 0)?)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("ofl-1.1", "open font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("odbl", "odbl", "odbl(?: v?1 0)?"),
    ("odbl", "open database", "open database license(?: v?1 0)?"),
    ("eupl-1.2", "eupl", "eupl(?: v)?(?: 1 2)?"),
    ("eupl-1.2", "european union", "european union public licence(?: v)?(?: 1 2)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("cc0", "zero", "(?:creative commons|cc) zero(?: 1 0)?"),
    ("cc-by-nc-nd", "by nc nd", "(?:cc|creative commons) by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "by nc sa", "(?:cc|creative commons) by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", "by nc", "(?:cc|creative commons) by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "by nd", "(?:cc|creative commons) by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "by sa", "(?:cc|creative commons) by sa(?: [1-4] 0)?"),
    ("cc-by-sa", "attribution", "creative commons attribution share ?alike(?: [1-4] 0)?"),
    ("cc-by", "cc by", "cc by(?: [1-4] 0)?"),
    ("cc-by", "commons by", "creative commons by(?: [1-4] 0)?"),
    ("proprietary", "proprietary", "(?:a )?(?:proprietary|commercial)"),
]
#: How texts speak of a license: pattern around its name, and priority.
STATEMENTS = [
    (r"spdx license identifier {}", 60),
    (r"(?:is |are )?(?:licensed|released|distributed|available|published|provided)(?: to you)? under(?: the)?(?: terms of)?"
     r"(?: the)? {}(?: licen[sc]e)?", 50),
    (r"(?:subject to|governed by|covered by)(?: the)?(?: terms of)?(?: the)? {}(?: licen[sc]e)?", 45),
    (r"(?:lizenziert unter(?: der)?|sous licence|bajo(?: la)? licencia) {}", 40),
    (r"(?:the )?{} licen[sc]e", 30),
    (r"licen[sc]e {}", 20),
]
#: Statements that name no license: label, keyword, pattern, priority.
OTHERS = [
    ("all-rights-reserved", "reserved", "all rights reserved", 10),
    ("public-domain", "domain", "(?:in|into|to) the public domain", 40),
    ("proprietary", "permission", "(?:no part|may not)(?: \\S+){1,12} without(?: the)?(?: prior)?(?: written)? permission", 35),
    ("mit", "granted", "permission is hereby granted free of charge to any person obtaining a copy", 55),
    ("isc", "granted", "permission to use copy modify and or distribute this software for any purpose", 55),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 55),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license", 55),
    ("copyright", "copyright", "copyright(?: c)? (?:19|20)[0-9]{2}", 5),
]
#: label, keyword, pattern, priority of every rule; fixed phrases come first of all.
RULES = ([(label, words.split()[-1], words, 100) for words, label in PHRASES]
         + [(label, keyword, around.format(f"(?:{name})"), priority)
            for around, priority in STATEMENTS for label, keyword, name in NAMES]
         + OTHERS)
#: Every rule's match has one of these, or "cc" and "by" as words in a row; other texts are not looked at further.
#: None spans two words, so it doesn't matter what stands between words.
CLUES = ["licen", "lizenz", "copyright", "permission", "redistribut", "domain", "reserved", "under", "subject", "governed",
         "covered"]
BREAKS = r"[\x00-/:-@\[-`{-\x7f]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Texts are scanned in blocks of so many words, with so many more on either side. No rule's match is longer than these.
BLOCK, AROUND = 256, 32
FOUND = "array<struct<begin: bigint, end: bigint, label: string, priority: int>>"


def scan_licenses(docs: DataFrame, text_col: str = "text", found_col: str = "licenses") -> DataFrame:
    """Add the license statements of each whole text: first and following word (from 0), label and priority.

    Words are runs of letters, digits and characters beyond ASCII. Fixed phrases
    are reported wherever their words stand one after another. The work grows
    with the length of the text, however many statements it holds. Null and empty
    texts have no statements. Other columns pass through; one named like the new
    column is replaced.
    """
    rules = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(f"(?<= )(?:{pattern})(?= )").alias("pattern"), F.lit(priority).alias("priority"))
                      for label, keyword, pattern, priority in RULES))
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), BREAKS, " ")), F.lit(" "))

    def spaces(part):
        return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

    def detect(block, live):
        def apply(rule):
            return F.transform(matches(block, rule["pattern"]), lambda m: F.struct(
                (spaces(F.substr(block, F.lit(1), m["begin"].cast("int"))) - 1).cast("long").alias("begin"),
                spaces(F.substr(block, F.lit(1), m["end"].cast("int"))).cast("long").alias("end"),
                rule["label"].alias("label"), rule["priority"].alias("priority")))

        return F.flatten(F.transform(F.filter(live, lambda r: F.contains(block, r["keyword"])), apply))

    def outranked(all_found, d):
        return F.exists(all_found, lambda o: (o["begin"] <= d["begin"]) & (o["end"] >= d["end"]) & (
            (o["priority"] > d["priority"]) | ((o["priority"] == d["priority"])
                                               & (o["end"] - o["begin"] > d["end"] - d["begin"]))))

    def bound(value, use):
        """Use a value that is worked out once: inside a lambda, a column would be at every mention."""
        return F.transform(F.array(value), use)[0]

    def scan(parts, live, first):
        """Statements that begin in the block of words from ``first`` on."""
        before = F.greatest(first - AROUND, F.lit(0))
        block = F.concat(F.lit(" "), F.array_join(F.slice(parts, before + 1, first - before + BLOCK + AROUND), " "), F.lit(" "))

        def own(found):
            kept = F.filter(found, lambda d: d["begin"].between(first - before, first - before + BLOCK - 1)
                            & ((d["priority"] == 100) | ~outranked(found, d)))
            return F.transform(F.array_distinct(kept), lambda d: F.struct(
                (d["begin"] + before).alias("begin"), (d["end"] + before).alias("end"), d["label"].alias("label"),
                d["priority"].alias("priority")))

        return bound(block, lambda text: bound(detect(text, live), own))

    def settled(joined):
        live = F.filter(rules, lambda r: F.contains(joined, r["keyword"]) & F.rlike(joined, r["pattern"]))
        return bound(live, lambda live: F.when(F.size(live) > 0, bound(F.split(F.trim(joined), " "), lambda parts: F.array_sort(
            F.flatten(F.transform(F.sequence(F.lit(0), F.size(parts) - 1, F.lit(BLOCK)), lambda first: scan(parts, live, first))))))
            .otherwise(F.array().cast(FOUND)))

    lower = F.lower(text)
    clue = F.contains(lower, F.lit("cc")) & F.rlike(text, F.lit(f"(?i)cc{BREAKS}by"))
    for part in CLUES:
        clue = F.contains(lower, F.lit(part)) | clue
    found = F.when(clue, bound(words, settled)).otherwise(F.array().cast(FOUND))
    return docs.drop(found_col).withColumn(found_col, found.cast(FOUND))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document names, where its fixed phrases stand, and how sure the finding is."""
    docs = documents_table(spark, root).select("doc_id", "text")
    base = F.filter("licenses", lambda d: d["priority"] == 100)

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")

    return scan_licenses(docs).select(
        "doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-/:-@\[-`{-\x7f]+")).cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"), F.array_min(F.transform(base, lambda d: d["begin"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["begin"])).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda d: d["priority"] / 100.0)), F.lit(0.0)).cast("double")
        .alias("score"))
