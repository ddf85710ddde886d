"""Candidate generation for edit-distance matching between two string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _drop_one(s: Column) -> Column:
    """Every string made by deleting one code point of s (empty for an empty s)."""
    return F.when(
        F.length(s) >= 1,
        F.transform(
            F.sequence(F.lit(1), F.length(s)),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))),
        ),
    ).otherwise(F.array().cast("array<string>"))


def deletion_variants(s: Column, k: int) -> Column:
    """The distinct strings reachable from s by deleting at most k code points."""
    out = F.array(s)
    frontier = F.array(s)
    for _ in range(k):
        frontier = F.array_distinct(F.flatten(F.transform(frontier, _drop_one)))
        out = F.concat(out, frontier)
    return F.array_distinct(out)


def edit_candidates(left: DataFrame, right: DataFrame, a: str, b: str, k: int) -> DataFrame:
    """Distinct (a, b) pairs that may lie within k edits: they share a deletion variant.

    Every pair within k Levenshtein edits is returned; the caller checks the exact distance. Strings
    of `left` more than k longer than all of `right` are set aside first, as the number of variants
    grows with a power of the length.
    """
    longest = right.agg(F.max(F.length(b))).first()[0] or 0
    lv = left.where(F.length(a) <= longest + k).select(a, F.explode(deletion_variants(F.col(a), k)).alias("_v"))
    rv = right.select(b, F.explode(deletion_variants(F.col(b), k)).alias("_v"))
    return lv.join(rv, "_v").select(a, b).distinct()
