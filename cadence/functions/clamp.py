"""Clamped-addition steps and their composition, as Spark column expressions.

One scoring step is x -> clamp(x + d, lo, hi). Any run of such steps is again a function
x -> clamp(x + s, L, H) with L <= H, and composing two of them gives

    (s1, L1, H1) then (s2, L2, H2)  =  (s1 + s2, clamp(L1 + s2, L2, H2), clamp(H1 + s2, L2, H2)).

The identity is (0, -inf, +inf). Because composition is associative, a long ordered fold can
be cut into chunks that are folded independently and then combined in order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEG_INF = float("-inf")
POS_INF = float("inf")


def clamp(x: Column, lo: Column, hi: Column) -> Column:
    """x held within [lo, hi]; NULL stays NULL."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, lo), hi))


def clamp_step(x: Column, d: Column, lower: float, upper: float) -> Column:
    return clamp(x + d, F.lit(lower), F.lit(upper))


def identity_summary() -> Column:
    return F.struct(F.lit(0.0).alias("s"), F.lit(NEG_INF).alias("L"), F.lit(POS_INF).alias("H"))


def compose_step(acc: Column, d: Column, lower: float, upper: float) -> Column:
    """acc followed by one step x -> clamp(x + d, lower, upper)."""
    lo, hi = F.lit(lower), F.lit(upper)
    return F.struct(
        (acc["s"] + d).alias("s"),
        clamp(acc["L"] + d, lo, hi).alias("L"),
        clamp(acc["H"] + d, lo, hi).alias("H"),
    )


def compose_summary(acc: Column, c: Column) -> Column:
    """acc followed by a composed function c = (s, L, H)."""
    return F.struct(
        (acc["s"] + c["s"]).alias("s"),
        clamp(acc["L"] + c["s"], c["L"], c["H"]).alias("L"),
        clamp(acc["H"] + c["s"], c["L"], c["H"]).alias("H"),
    )


def fold_summary(deltas: Column, lower: float, upper: float) -> Column:
    """The composed function of an ordered array of deltas, as a struct (s, L, H)."""
    return F.aggregate(deltas, identity_summary(), lambda acc, d: compose_step(acc, d, lower, upper))


def apply_summary(x: Column, s: Column, lo: Column, hi: Column) -> Column:
    return clamp(x + s, lo, hi)


def apply_chunk(x: Column, chunk: Column) -> Column:
    """Advances a score over one chunk's composed function."""
    return apply_summary(x, chunk["s"], chunk["L"], chunk["H"])


def fold_chunks(chunks: Column) -> Column:
    """Score after an ordered array of chunks, starting from 0."""
    return F.aggregate(chunks, F.lit(0.0), apply_chunk)


_CUTS = "array<struct<p:double,top:boolean,before:bigint>>"


def cut_counts(deltas: Column, lower: float, upper: float) -> Column:
    """How many of an ordered array's steps the bounds cut, for any starting score: see ``count_cuts``.

    A score moves freely until a bound first cuts it. From then on it goes the way of a score that started at
    that bound, so following these two is enough. One entry (p, n) is listed for each step that can be the first
    to cut: those where the running total p reaches further up or down than before, until the totals span the
    whole range and every score has been cut. n counts the cuts from that step on.
    """
    start = F.struct(
        F.lit(0.0).alias("p"),
        F.lit(NEG_INF).alias("most"),
        F.lit(POS_INF).alias("least"),
        F.lit(max(upper, 0.0)).alias("high"),
        F.lit(min(lower, 0.0)).alias("low"),
        F.lit(0).cast("bigint").alias("n_high"),
        F.lit(0).cast("bigint").alias("n_low"),
        F.array().cast(_CUTS).alias("cuts"),
    )

    def outside(x: Column) -> Column:
        return (~x.between(lower, upper)).cast("bigint")

    def step(acc: Column, d: Column) -> Column:
        p = acc["p"] + d
        up = p > acc["most"]
        free = acc["most"] - acc["least"] <= F.lit(upper - lower + 1.0)
        cut = F.struct(p.alias("p"), F.lit(True).alias("top"), acc["n_high"].alias("before"))
        cut_low = F.struct(p.alias("p"), F.lit(False).alias("top"), acc["n_low"].alias("before"))
        cuts = F.when(free & up, F.array_append(acc["cuts"], cut)).otherwise(acc["cuts"])
        return F.struct(
            p.alias("p"),
            F.greatest(acc["most"], p).alias("most"),
            F.least(acc["least"], p).alias("least"),
            clamp_step(acc["high"], d, lower, upper).alias("high"),
            clamp_step(acc["low"], d, lower, upper).alias("low"),
            (acc["n_high"] + outside(acc["high"] + d)).alias("n_high"),
            (acc["n_low"] + outside(acc["low"] + d)).alias("n_low"),
            F.when(free & (p < acc["least"]), F.array_append(cuts, cut_low)).otherwise(cuts).alias("cuts"),
        )

    def counted(acc: Column) -> Column:
        return F.transform(
            acc["cuts"],
            lambda c: F.struct(
                c["p"].alias("p"),
                c["top"].alias("top"),
                (F.when(c["top"], acc["n_high"]).otherwise(acc["n_low"]) - c["before"]).alias("n"),
            ),
        )

    return F.aggregate(deltas, start, step, counted)


def count_cuts(x: Column, cuts: Column, lower: float, upper: float) -> Column:
    """How many steps the bounds cut when a score x enters the steps that ``cut_counts`` describes."""
    hit = F.filter(cuts, lambda c: F.when(c["top"], x + c["p"] > upper).otherwise(x + c["p"] < lower))
    return F.coalesce(F.get(hit, F.lit(0))["n"], F.lit(0).cast("bigint"))
