"""URL verdicts from a cascade of Bloom filters, exact for every key of the corpus.

The first filter holds the listed keys. Keys of the corpus that it takes for listed by mistake go into
the second filter, listed keys which that one takes for mistakes go into the third, and so on until no
mistakes are left. Since the cascade is built over all keys that occur, its answers are exact, and a
page is judged where it lies, without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log, log2
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.columns import unused_names
from cadence.session import shared_dir

#: Keys whose cascade one task builds, about.
KEYS_PER_SHARD = 200_000
#: Filters are broadcast in parts of at most this size; each part judges the keys that it covers.
MAX_BROADCAST_BYTES = 256_000_000

#: Each level halves the mistakes at least, so this many are only reached if two keys cannot be told apart.
MAX_LEVELS = 200

_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class PathRule(NamedTuple):
    """Holds for a host with its subdomains where the url's path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Level:
    bits: np.ndarray
    size: int
    hashes: int


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for a null url and one without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), _A_TO_Z, _A_TO_Z.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def _positions(first: np.ndarray, second: np.ndarray, level: int, hashes: int, size: np.ndarray | int) -> np.ndarray:
    """Bit positions (hashes x keys) by double hashing, different on every level."""
    odd = np.uint64(2 * (level * 0x9E3779B97F4A7C15 % 2**62) + 1)

    def mixed(key: np.ndarray) -> np.ndarray:
        spread = (key ^ (key >> np.uint64(29))) * odd
        return spread ^ (spread >> np.uint64(32))

    with np.errstate(over="ignore"):
        steps = np.arange(1, hashes + 1, dtype=np.uint64)[:, None] * (mixed(second) | np.uint64(1))
        return (mixed(first) + steps) % np.asarray(size, dtype=np.uint64)


def _holds(level: Level, number: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    at = _positions(first, second, number, level.hashes, level.size)
    return ((level.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(0)


def build_levels(first: np.ndarray, second: np.ndarray, listed: np.ndarray) -> list[Level]:
    """The cascade for keys given by two 64-bit hashes each; `listed` tells which keys it must hold."""
    inside = np.flatnonzero(listed)
    outside = np.flatnonzero(~listed)
    levels: list[Level] = []
    while len(inside):
        if len(levels) == MAX_LEVELS:
            raise ValueError("a listed and an unlisted key have the same hashes")
        # The first level is sized for few mistakes among the other keys, the later ones for half.
        rate = min(0.5, len(inside) / max(1, len(outside)) * 0.7) if not levels else 0.5
        size = max(64, ceil(len(inside) * -log(rate) / log(2) ** 2))
        bits = np.zeros(size // 8 + 1, np.uint8)
        number, hashes = len(levels), max(1, round(-log2(rate)))
        at = _positions(first[inside], second[inside], number, hashes, size).ravel()
        np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        levels.append(Level(bits, size, hashes))
        mistaken = outside[_holds(levels[-1], number, first[outside], second[outside])]
        inside, outside = mistaken, inside
    return levels


def in_cascade(levels: Sequence[Level], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each key is listed: it is when the first level without it has an odd number (from 0)."""
    answer = np.zeros(len(first), bool)
    open_ = np.arange(len(first))
    for number, level in enumerate(levels):
        held = _holds(level, number, first[open_], second[open_])
        answer[open_[~held]] = number % 2 == 1
        open_ = open_[held]
    answer[open_] = len(levels) % 2 == 1
    return answer


def key_hashes(key: str) -> tuple[Column, Column]:
    """Two independent hashes of a key: the second starts from another state, not from the first's result."""
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def build_cascade(keys: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Cascades over all keys of a table, one row per shard of keys; both tables have the column `key`.

    `listed` may have keys that never occur in `keys`. Repeated keys are folded before they move; null keys
    are left out and count as not listed.
    """
    both = keys.select(key, F.lit(False).alias("listed")).unionByName(listed.select(key, F.lit(True).alias("listed")))
    first, second = key_hashes(key)
    distinct = (
        both.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("listed").alias("listed"))
        .select(first.alias("first"), second.alias("second"), "listed")
    )
    shards = max(1, -(-both.agg(F.approx_count_distinct(key)).first()[0] // KEYS_PER_SHARD))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        hashes = [group[c].to_numpy(np.int64).view(np.uint64) for c in ("first", "second")]
        levels = build_levels(*hashes, group["listed"].to_numpy(bool))
        row = [int(group["shard"].iloc[0]), [v.bits.tobytes() for v in levels], [v.size for v in levels], [v.hashes for v in levels]]
        return pd.DataFrame([row], columns=["shard", "bits", "sizes", "hashes"])

    return (
        distinct.withColumn("shard", F.pmod("first", F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInPandas(build, "shard int, bits array<binary>, sizes array<bigint>, hashes array<int>")
    )


def with_membership(rows: DataFrame, key: str, cascade: DataFrame, column: str = "listed") -> DataFrame:
    """`rows` with whether each one's key is listed, exact for all keys that the cascade was built over.

    An existing column of that name is replaced. The filters are read by the driver and broadcast, in
    parts of at most MAX_BROADCAST_BYTES: with more than one part, the rows are read once per part.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    cascade = cascade.checkpoint()
    n_bytes = F.aggregate("bits", F.lit(0).cast("long"), lambda n, b: n + F.octet_length(b))
    total, shards = cascade.agg(F.coalesce(F.sum(n_bytes), F.lit(0)), F.coalesce(F.max("shard") + 1, F.lit(1))).first()
    parts = max(1, -(-total // MAX_BROADCAST_BYTES))
    first, second = key_hashes(key)
    shard = F.pmod(first, F.lit(shards)).cast("int")

    def judged(part: int) -> DataFrame:
        levels = {
            r.shard: [Level(np.frombuffer(b, np.uint8), n, h) for b, n, h in zip(r.bits, r.sizes, r.hashes)]
            for r in cascade.where(F.col("shard") % parts == part).toLocalIterator()
        }
        shared = spark.sparkContext.broadcast(levels)

        @F.pandas_udf("boolean")
        def member(shards: pd.Series, first: pd.Series, second: pd.Series) -> pd.Series:
            answer = np.zeros(len(shards), bool)
            for number, at in shards.groupby(shards).indices.items():
                hashes = [h.to_numpy(np.int64)[at].view(np.uint64) for h in (first, second)]
                answer[at] = in_cascade(shared.value.get(number, []), *hashes)
            return pd.Series(answer)

        own = rows if parts == 1 else rows.where(shard % parts == part)
        return own.withColumn(column, member(shard, first, second) & F.col(key).isNotNull())

    out = judged(0)
    for part in range(1, parts):
        out = out.unionByName(judged(part))
    return out


def rule_for(host: Column, path: Column, rules: Sequence[PathRule]) -> Column:
    """The fitting rule with the longest text, as a struct of rule and verdict; else null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        here = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits = F.when(here, value).otherwise(fits)
    return fits


def link_list_hosts(pages: DataFrame, share: float = 0.08, separators: int = 3) -> DataFrame:
    """Hosts of which more than `share` of the pages are lists of links: the column host.

    A page is one if its title has at least `separators` upright strokes. `pages` has url and html; a null
    html counts as an ordinary page.
    """
    title = F.regexp_extract("html", r"(?is)<title>([^<]*)", 1)
    is_list = F.coalesce(F.regexp_count(title, F.lit(r"\|")) >= separators, F.lit(False))
    host, _ = url_parts(F.col("url"))
    lists = pages.select(host.alias("host"), is_list.cast("int").alias("is_list")).groupBy("host").agg(F.avg("is_list"))
    return lists.where(F.col("avg(is_list)") > share).select("host")


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: Sequence[PathRule]) -> DataFrame:
    """`pages` with host, path, rule and verdict (`allow` or `block`); existing ones are replaced.

    A rule decides where one fits. Elsewhere a page is blocked if its host is one of `blocked`, a table with
    the column `host` in lower case. A null url, or one without `://`, has an empty host and is allowed
    unless that is listed. Repeated pages are kept; an empty table gives an empty one, and so may `blocked`
    be empty.
    """
    host, path = url_parts(F.col("url"))
    split = pages.withColumns({"host": host, "path": path})
    listed, fitting = unused_names(split, "listed", "fitting")
    judged = with_membership(split, "host", build_cascade(split, blocked, "host"), listed)
    return (
        judged.withColumn(fitting, rule_for(F.col("host"), F.col("path"), rules))
        .withColumn("rule", F.col(fitting)["rule"])
        .withColumn("verdict", F.coalesce(F.col(fitting)["verdict"], F.when(F.col(listed), "block").otherwise("allow")))
        .drop(fitting, listed)
    )
