"""Design probabilities of the app's vocabulary, repeatable weighted draws, and generators.

Names are skewed by frequency rank: rank r of n gets a weight exp(exp((n + 2 - r) / scale)),
normalised per kind. The scale is 60 for actions and 10 for event types.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.hashing import uniform
from cadence.functions.sizing import broadcast_bounded
from cadence.functions.timecols import to_day_number
from cadence.session import shared_dir

# Softmax scale per vocabulary kind.
RANK_SCALES = {"se_action": 60.0, "event_type": 10.0}

# Draws are matched to names through this many equal-width slots of [0, 1).
DRAW_SLOTS = 4096
MAX_BROADCAST_SLOTS = 1_000_000
#: Events expected in one piece of a day at most.
MAX_PIECE_RATE = 50.0
#: Days of one customer whose events are drawn by the same task.
DAYS_TOGETHER = 30


def rank_softmax_weights(vocabulary: DataFrame) -> DataFrame:
    """Probability of every vocabulary name from its rank within its kind."""
    scale = F.create_map(*[x for k, v in RANK_SCALES.items() for x in (F.lit(k), F.lit(v))])[F.col("kind")]
    per_kind = Window.partitionBy("kind")
    z = F.exp((F.col("n") + F.lit(2) - F.col("freq_rank")) / scale)
    scored = (
        vocabulary.withColumn("n", F.count(F.lit(1)).over(per_kind))
        .withColumn("z", z)
        .withColumn("e", F.exp(F.col("z") - F.max("z").over(per_kind)))
    )
    return scored.select(
        "name",
        "kind",
        "freq_rank",
        (F.col("e") / F.sum("e").over(per_kind)).alias("probability"),
    )


def category_slots(weights: DataFrame, slots: int = DRAW_SLOTS) -> DataFrame:
    """Cumulative bands [lo, hi) of each name, listed once per slot of [0, 1) they overlap."""
    order = Window.orderBy("freq_rank", "name")
    bands = (
        weights.withColumn("hi", F.sum("probability").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total", F.sum("probability").over(Window.partitionBy()))
        .withColumn("hi", F.col("hi") / F.col("total"))
        .withColumn("lo", F.coalesce(F.lag("hi").over(order), F.lit(0.0)))
    )
    first = F.floor(F.col("lo") * slots).cast("int")
    last = F.least(F.ceil(F.col("hi") * slots).cast("int") - 1, F.lit(slots - 1))
    return bands.where(F.col("hi") > F.col("lo")).select(
        "name", "lo", "hi", F.explode(F.sequence(first, F.greatest(first, last))).alias("slot")
    )


def weighted_category_assign(
    events: DataFrame, vocabulary: DataFrame, seed: int, kind: str = "se_action"
) -> DataFrame:
    """A stand-in name per distinct event id, drawn with the design probabilities.

    The draw depends only on (seed, event_id): a hashed uniform u is matched to the name
    whose cumulative band holds it, through an equi-join on u's slot. Any partitioning and
    any rerun give the same rows.
    """
    weights = rank_softmax_weights(vocabulary).where(F.col("kind") == kind)
    slots = broadcast_bounded(category_slots(weights), MAX_BROADCAST_SLOTS)
    ids = events.select("event_id").distinct().withColumn("u", uniform(F.lit(seed), F.col("event_id")))
    ids = ids.withColumn("slot", F.floor(F.col("u") * DRAW_SLOTS).cast("int"))
    return (
        ids.join(slots, "slot")
        .where((F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi")))
        .select("event_id", F.col("name").alias("drawn_action"))
    )


def numbered_by_activity(events: DataFrame) -> DataFrame:
    """(number, n_events) of every known customer, numbered from 0 by events descending, then by id.

    Customers are sorted over all tasks. A row's number is its place in its task plus the customers of the
    tasks before, so nothing passes through a single task but one count per task.
    """
    shared_dir(events.sparkSession)  # names the folder for checkpoints
    counts = events.where(F.col("cluid").isNotNull()).groupBy("cluid").agg(F.count(F.lit(1)).alias("n_events"))
    # The upper bits of this id are the task's number, the lower ones the row's place in it.
    placed = counts.orderBy(F.desc("n_events"), "cluid").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("place", 33)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = F.col("place") - F.shiftleft(F.col("task"), 33)
    # One row per task of the sort.
    return (
        placed.withColumn("task", task)
        .join(F.broadcast(tasks), "task")
        .select((F.col("first") + inside).alias("number"), "n_events")
    )


def with_drawn_name(rows: DataFrame, vocabulary: DataFrame, kind: str, draw: Column, column: str) -> DataFrame:
    """Adds a name of one kind to every row, drawn with the design probabilities by `draw`, uniform in [0, 1)."""
    weights = rank_softmax_weights(vocabulary).where(F.col("kind") == kind)
    slots = broadcast_bounded(category_slots(weights).withColumnRenamed("name", column), MAX_BROADCAST_SLOTS)
    drawn = rows.withColumn("u", draw).withColumn("slot", F.floor(F.col("u") * DRAW_SLOTS).cast("int"))
    inside = (F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi"))
    return drawn.join(slots, "slot").where(inside).select(*rows.columns, column)


def standin_log(
    events: DataFrame, vocabulary: DataFrame, start: dt.date = dt.date(2024, 1, 1), days: int = 365, seed: int = 42
) -> DataFrame:
    """An invented event log with as many customers as a real one, and as busy: cluid, tst, event_type, se_action.

    Customers are numbered by their activity, so no real id is carried over. Each has a Poisson-distributed
    number of events a day, its real events over `days` on average, at uniform times. Types and actions are
    drawn independently with their design probabilities. The rows depend on the input and the seed only.
    """
    rates = numbered_by_activity(events).select(
        F.lpad(F.col("number").cast("string"), 8, "0").alias("cluid"),
        (F.col("n_events") / F.lit(float(days))).alias("rate"),
    )
    log = event_arrivals(rates, start, start + dt.timedelta(days=days), seed, keep_draw=True)
    for number, kind in enumerate(("event_type", "se_action")):
        log = with_drawn_name(log, vocabulary, kind, uniform(F.lit(seed), F.lit(number), F.col("draw")), kind)
    return log.select("cluid", "tst", "event_type", "se_action")


def customer_rates(spark: SparkSession, n: int = 1000, seed: int = 42) -> DataFrame:
    """n customers with zero-padded 8-digit ids and a lognormal(1, 1) daily event rate.

    The normal draw is Box-Muller on two hashed uniforms of (seed, customer), so the table is
    the same under any partitioning. Rows are sorted by rate, lowest first.
    """
    ids = spark.range(n)
    u1 = uniform(F.lit(seed), F.col("id"), F.lit(1))
    u2 = uniform(F.lit(seed), F.col("id"), F.lit(2))
    z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return ids.select(
        F.format_string("%08d", F.col("id")).alias("cluid"), F.exp(F.lit(1.0) + z).alias("rate")
    ).orderBy("rate")


def _poisson_distribution(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 and so on, as an array that ends far beyond the mean."""
    k_max = F.ceil(rate + F.lit(10.0) * F.sqrt(rate) + F.lit(20.0)).cast("int")
    log_rate = F.log(rate)

    def step(acc, k):
        lp = F.when(k == 0, -rate).otherwise(acc["lp"] + log_rate - F.log(k.cast("double")))
        c = acc["c"] + F.exp(lp)
        return F.struct(lp.alias("lp"), c.alias("c"), F.array_append(acc["all"], c).alias("all"))

    first = F.struct(F.lit(0.0).alias("lp"), F.lit(0.0).alias("c"), F.array().cast("array<double>").alias("all"))
    return F.aggregate(F.sequence(F.lit(0), k_max), first, step)["all"]


def event_arrivals(
    rates: DataFrame, start: dt.date, end: dt.date, seed: int = 42, keep_draw: bool = False
) -> DataFrame:
    """Events of each customer: a Poisson(rate) count per day of [start, end), at uniform times.

    A busy customer's day is cut into equal pieces with at most MAX_PIECE_RATE events expected in each,
    which leaves counts and times distributed as before. Each piece draws its count by inverting the
    Poisson distribution function on a hashed uniform, and then emits that many events at uniform
    times. The function's values depend on the rate alone and are listed once per customer and month.
    `keep_draw` adds a hash of its own to every event, for further draws.

    A few rates make many events, so customers and months are spread over all tasks first.
    """
    first, last = to_day_number(start), to_day_number(end) - 1
    month = F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(DAYS_TOGETHER))).alias("month")
    tasks = int(rates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rates.select("cluid", "rate", month).repartition(tasks, "cluid", "month")
    pieces = F.greatest(F.ceil(F.col("rate") / MAX_PIECE_RATE), F.lit(1)).cast("bigint")
    listed = spread.select("cluid", "month", pieces.alias("pieces"), (F.col("rate") / pieces).alias("rate")).select(
        "cluid", "month", "pieces", _poisson_distribution(F.col("rate")).alias("distribution")
    )
    day = F.explode(F.sequence("month", F.least(F.col("month") + (DAYS_TOGETHER - 1), F.lit(last))))
    days = listed.select("cluid", "pieces", "distribution", day.alias("day")).select(
        "cluid",
        "day",
        "distribution",
        (F.lit(86_400_000_000.0) / F.col("pieces")).alias("width"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)).alias("piece"),
    )
    key = [F.lit(seed), F.col("cluid"), F.col("day"), F.col("piece")]
    # As many values lie at or below the uniform as the piece has events.
    reached = F.filter("distribution", lambda c: c <= F.col("u"))
    events = (
        days.withColumn("u", uniform(*key, F.lit(0)))
        .select("cluid", "day", "piece", "width", F.posexplode(reached).alias("at", "value"))
        .select("cluid", "day", "piece", "width", (F.col("at") + 1).alias("ordinal"))
    )
    offset = F.floor((F.col("piece") + uniform(*key, F.col("ordinal"))) * F.col("width"))
    offset = F.least(offset, F.lit(86_400_000_000 - 1))
    return events.select(
        "cluid",
        F.timestamp_micros(F.col("day") * F.lit(86_400_000_000) + offset.cast("bigint")).alias("tst"),
        *([F.xxhash64(*key, F.col("ordinal"), F.lit("draw")).alias("draw")] if keep_draw else []),
    )
