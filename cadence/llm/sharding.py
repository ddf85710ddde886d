"""Reproducible global shuffle into shards, computed row by row.

Rows are numbered 0 to n-1 in an order that depends on their key only. A Feistel network turns the
number into a pseudo-random one of the same range, so shard and slot follow by division: nothing is
sorted globally, and any row's place can be computed again from its number.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.columns import unused_names

#: An even number, so that both halves return to their places.
FEISTEL_ROUNDS = 6
#: Rows that share a numbering bucket, about. One task sorts a bucket.
ROWS_PER_BUCKET = 200_000


def _halves(rows: int) -> tuple[int, int]:
    """Sizes a and b of the two halves, with rows <= a * b < rows + a."""
    a = max(1, isqrt(max(0, rows - 1)) + 1)
    return a, max(1, -(-rows // a))


def feistel(number: Column, rows: int, seed: int) -> Column:
    """One pass of the permutation of 0 to a*b-1, a*b being slightly more than `rows`."""
    a, b = _halves(rows)
    start = F.struct((number % a).alias("left"), F.floor(number / a).cast("long").alias("right"))

    def mix(state: Column, turn: Column) -> Column:
        size = F.when(turn % 2 == 0, F.lit(a)).otherwise(F.lit(b)).cast("long")
        moved = state["left"] + F.pmod(F.xxhash64(state["right"], turn, F.lit(seed)), size)
        return F.struct(state["right"].alias("left"), (moved % size).alias("right"))

    turns = F.array(*[F.lit(i) for i in range(FEISTEL_ROUNDS)])
    return F.aggregate(turns, start, mix, lambda s: s["left"] + s["right"] * a)


def _walk(number: Column, rows: int, seed: int, passes: int) -> Column:
    """Repeats the permutation while the result lies outside 0 to rows-1, at most `passes` times."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(passes)),
        number,
        lambda at, _: F.when(at < rows, at).otherwise(feistel(at, rows, seed)),
    )


def longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """Passes after which every number of the range that left it has come back.

    Fewer than the square root of `rows` numbers lie outside, and only they need another pass. Some may
    form cycles of their own, which nothing enters. All others have come back as soon as further passes
    bring none of them back, because a longer way in would lead through numbers with shorter ones.
    """
    a, b = _halves(rows)
    passes = 1
    while a * b > rows > 0:
        still = [F.count_if(_walk(F.col("id"), rows, seed, n) >= rows) for n in (passes, 2 * passes)]
        now, later = spark.range(rows, a * b).agg(*still).first()
        if now == later:
            break
        passes *= 2
    return passes


def shuffled_number(spark: SparkSession, number: Column, rows: int, seed: int) -> Column:
    """The permutation of 0 to rows-1: one pass, then walks along the cycle back into the range."""
    return _walk(feistel(number, rows, seed), rows, seed, longest_walk(spark, rows, seed))


def number_rows(rows: DataFrame, key: list[str], column: str, total: int) -> DataFrame:
    """Adds consecutive numbers from 0 that depend on the key columns only, not on partitioning.

    The key should tell rows apart; rows equal in it are numbered next to each other in any order.
    Rows go to buckets by a hash of the key, which are counted first, so that each bucket can be
    numbered by itself.
    """
    buckets = max(1, -(-total // ROWS_PER_BUCKET))
    bucket, row, first_row = unused_names(rows, "bucket", "row", "first_row")
    marked = rows.withColumn(bucket, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    first = (
        marked.groupBy(bucket)
        .agg(F.count("*").alias("rows"))
        .select(bucket, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(first_row))
    )
    inside = F.row_number().over(Window.partitionBy(bucket).orderBy(*key))
    # At most one row per ROWS_PER_BUCKET input rows is broadcast: 12 bytes for each 200,000 rows.
    return (
        marked.withColumn(row, inside)
        .join(F.broadcast(first), bucket)
        .withColumn(column, F.col(first_row) + F.col(row) - 1)
        .drop(bucket, row, first_row)
    )


def assign_shards(rows: DataFrame, key: list[str], shards: int, seed: int = 42) -> DataFrame:
    """Adds `shard` (0 to shards-1) and `slot` (from 0 in each shard, without gaps).

    Shard sizes differ by one row at most. The same keys, shard count and seed give the same places
    whatever the partitioning. Existing columns named shard or slot are replaced. Null keys are keys
    like others; an empty table gives an empty one.
    """
    total = rows.count()
    number, place = unused_names(rows, "number", "place")
    numbered = number_rows(rows, key, number, total)
    return (
        numbered.withColumn(place, shuffled_number(rows.sparkSession, F.col(number), total, seed))
        .withColumn("shard", (F.col(place) % shards).cast("int"))
        .withColumn("slot", F.floor(F.col(place) / shards).cast("long"))
        .drop(number, place)
    )
