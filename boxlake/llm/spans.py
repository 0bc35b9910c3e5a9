"""Lists of typed character ranges found in texts."""

from __future__ import annotations

from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, begin: bigint, end: bigint>>"


def listed(spans: str, kinds: list[str] | None = None) -> F.Column:
    """``kind:begin:end`` of each range in list order, comma-joined; only the given kinds, if any are given."""
    kept = F.col(spans) if kinds is None else F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def count_of(spans: str, kind: str) -> F.Column:
    """Number of ranges of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def matches(text: F.Column, pattern: F.Column | str) -> F.Column:
    """``begin, end, value`` of every match of a pattern, in characters, leftmost first and without overlap.

    The texts between the matches give the positions.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(MATCHES).alias("found"))

    def step(state, pair):
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        return F.struct(end.alias("at"), F.array_append(state["found"], F.struct(
            begin.alias("begin"), end.alias("end"), pair["value"].alias("value"))).alias("found"))

    return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, step, lambda state: state["found"])


MATCHES = "array<struct<begin: bigint, end: bigint, value: string>>"
