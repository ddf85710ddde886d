"""Mixes sources to target weights by copying or dropping whole documents, with column expressions only.

A source's target divided by its size is how often each of its documents should occur, a fraction such as
1.7. Pivotal rounding makes whole numbers of these and keeps the source's words: two documents with
fractional copies meet, and a random one of the two possible transfers of words between them leaves one with
a whole number. The other goes on to the next meeting. Blocks of documents are rounded separately, each
leaves one fraction, and these meet again in a tree of blocks until one block per source is left. That last
one includes a random share of the documents, which take up what a large document leaves over.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.hashing import uniform
from cadence.functions.sizing import broadcast_bounded
from cadence.llm.line_rules import let
from cadence.session import shared_dir

#: Times that a source, and a document, may occur at most.
MAX_COPIES = 3
#: Documents that one task rounds together, about.
BLOCK = 256
#: In a source's last block, every so many documents, by size, are kept for the end to even out the words.
CLOSING_EVERY = 8
MAX_BROADCAST_SOURCES = 100_000
#: Fractions closer to a whole number than this are whole.
EXACT = 1e-9


def source_targets(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Size and target of each source, from documents with source, size and rows.

    Sources in order of code points, null last, take the weights in turn and share all words by weight. None
    gets more than MAX_COPIES times its size; what it leaves is shared by weight among the others. So each
    target is the smaller of that limit and weight * level, with one level for all: the level at which the
    targets add up to all words. Sources are reached by their limit in the order of limit / weight.
    """
    sources = docs.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("source_documents")
    )
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number, F.lit(len(weights))))
    limit = F.col("source_size") * MAX_COPIES
    weighted = sources.withColumn("weight", weight).withColumn("reach", limit / F.col("weight"))
    lower = Window.orderBy("reach", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    all_sources = Window.partitionBy()
    limited = F.coalesce(F.sum(limit).over(lower), F.lit(0))
    free = F.sum("weight").over(all_sources) - F.coalesce(F.sum("weight").over(lower), F.lit(0.0))
    level = (F.sum("source_size").over(all_sources) - limited) / free
    # The level, were this source the first that its limit does not hold back.
    levelled = weighted.withColumn("level", level)
    first = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(all_sources)["level"]
    target = F.least(limit.cast("double"), F.col("weight") * first)
    return levelled.select("source", "source_size", "source_documents", target.alias("target"))


def _rounded(copies: Column) -> Column:
    """The copies, as a whole number if they are one but for a rounding error."""
    return F.when(F.abs(copies - F.round(copies)) < EXACT, F.round(copies)).otherwise(copies)


def _meet(carrier: Column, other: Column, draw: Column) -> Column:
    """Two documents after words have passed between them until one has whole copies.

    Of the two directions one is drawn such that both keep their expected copies.
    """

    def room(d: Column, up: bool) -> Column:
        return (F.ceil(d["copies"]) - d["copies"] if up else d["copies"] - F.floor(d["copies"])) * d["size"]

    gain = F.least(room(carrier, True), room(other, False))
    loss = F.least(room(carrier, False), room(other, True))
    moved = F.when(draw * (gain + loss) < loss, gain).otherwise(-loss)
    return F.struct(
        carrier.withField("copies", _rounded(carrier["copies"] + moved / carrier["size"])).alias("carrier"),
        other.withField("copies", _rounded(other["copies"] - moved / other["size"])).alias("other"),
    )


def _nearest(document: Column) -> Column:
    """The nearest number of copies that the document may have."""
    return F.greatest(F.least(F.round(document["copies"]), F.lit(float(MAX_COPIES)) * document["rows"]), F.lit(0.0))


def _hand_over(carrier: Column, other: Column) -> Column:
    """Rounds the carrier to the nearest copies; the other document takes over the difference in words."""
    whole = _nearest(carrier)
    left = (carrier["copies"] - whole) * carrier["size"]
    return F.struct(
        carrier.withField("copies", whole).alias("carrier"),
        other.withField("copies", other["copies"] + left / other["size"]).alias("other"),
    )


def _settle(documents: Column, draw: Callable[[Column], Column]) -> Column:
    """Lets the documents of a block meet in turn: all with whole copies, and the last carrier with a fraction.

    Documents marked `closing` take over what the carrier leaves when it is rounded.
    """

    def turn(state: Column, document: Column) -> Column:
        carrier = state["carrier"]
        met = F.when(document["closing"], _hand_over(carrier, document)).otherwise(
            _meet(carrier, document, draw(document))
        )

        def sort(m: Column) -> Column:
            settled = m["carrier"]["copies"] == F.floor(m["carrier"]["copies"])
            return F.struct(
                F.when(settled, m["other"]).otherwise(m["carrier"]).alias("carrier"),
                F.array_append(state["done"], F.when(settled, m["carrier"]).otherwise(m["other"])).alias("done"),
            )

        return let(met, sort)

    start = F.struct(F.get(documents, F.lit(0)).alias("carrier"), F.slice(documents, 1, 0).alias("done"))
    return F.aggregate(F.slice(documents, F.lit(2), F.size(documents)), start, turn)


def _round_blocks(documents: DataFrame, keys: list[str], seed: int, level: int) -> DataFrame:
    """Settles each block; `carrier` marks the document that may have a fraction left."""
    fields = [c for c in documents.columns if c not in keys]
    first = [F.col("closing"), (-F.col("size")).alias("order"), F.col("draw")]
    block = F.array_sort(F.collect_list(F.struct(*first, *[c for c in fields if c not in ("closing", "draw")])))
    settled = _settle(block, lambda d: uniform(F.lit(seed), F.lit(level), d["draw"]))
    marked = let(
        settled,
        lambda s: F.array_append(
            F.transform(s["done"], lambda d: F.struct(d.alias("d"), F.lit(False).alias("carrier"))),
            F.struct(s["carrier"].alias("d"), F.lit(True).alias("carrier")),
        ),
    )
    rows = documents.groupBy(*keys).agg(marked.alias("all")).select(*keys, F.explode("all").alias("one"))
    return rows.select(*keys, *[F.col(f"one.d.{c}").alias(c) for c in fields], "one.carrier")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), seed: int = 42) -> DataFrame:
    """How often each document occurs in the mix: doc_id, source, size, source_size, target, copies.

    `docs` has doc_id, source and size (words, null counting as 0); other columns are ignored. The result has
    one row for each row of `docs`, repeated ones included. Copies are whole numbers from 0 to MAX_COPIES, and
    depend on the rows and the seed only. A null source is a source of its own. Documents without words take
    no part in the meetings and occur as often as the whole part of their source's ratio says. An empty table
    gives an empty one.
    """
    shared_dir(docs.sparkSession)  # names the folder for checkpoints
    size = F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long"))
    # Equal rows are rounded as one document of several rows, so that no block is filled with them.
    counted = docs.groupBy("doc_id", "source", size.alias("size")).agg(F.count("*").alias("rows")).checkpoint()
    sources = source_targets(counted, weights)
    documents = counted.join(
        broadcast_bounded(sources, MAX_BROADCAST_SOURCES), counted["source"].eqNullSafe(sources["source"])
    ).drop(sources["source"])
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("source_documents") / BLOCK)
    documents = (
        documents.withColumn("copies", _rounded(ratio * F.col("rows")))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("block", F.pmod(F.xxhash64("draw"), blocks))
        .withColumn("closing", F.lit(False))
        .drop("source_documents")
    )
    whole = (F.col("copies") == F.floor("copies")) | (F.col("size") == 0)
    done = [documents.where(whole)]
    open_ = documents.where(~whole)
    # Block 0 waits for the last meeting; the others' carriers meet in ever fewer blocks.
    waiting, open_ = open_.where(F.col("block") == 0), open_.where(F.col("block") > 0)
    left = sources.agg(F.max("source_documents")).first()[0] or 0
    level = 0
    while left > BLOCK:
        left = -(-left // BLOCK)
        level += 1
        settled = _round_blocks(open_, ["source", "block"], seed, level).checkpoint()
        done.append(settled.where(~F.col("carrier")).drop("carrier"))
        open_ = settled.where("carrier").drop("carrier").withColumn("block", F.ceil(F.col("block") / BLOCK))
    by_size = F.row_number().over(Window.partitionBy("source").orderBy("size", "draw"))
    ladder = F.pmod(by_size + F.xxhash64("source", F.lit(seed)), F.lit(CLOSING_EVERY)) == 0
    last = waiting.unionByName(open_).withColumn("closing", ladder)
    last = _round_blocks(last, ["source"], seed, level + 1).drop("carrier")
    done.append(last.withColumn("copies", _nearest({"copies": F.col("copies"), "rows": F.col("rows")})))
    return _each_row(reduce(DataFrame.unionByName, done))


def _each_row(documents: DataFrame) -> DataFrame:
    """One row for each row that a document stands for, its copies dealt evenly."""
    copies, rows = F.floor("copies").cast("long"), F.col("rows")
    # In two steps, so that no array is as long as a document has rows.
    some = documents.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), rows - 1, F.lit(10_000))))
    until = F.least(F.col("from") + 9_999, rows - 1)
    each = some.withColumn("row", F.explode(F.sequence("from", until)))
    dealt = F.floor(copies / rows) + F.when(F.col("row") < copies % rows, 1).otherwise(0)
    return each.select("doc_id", "source", "size", "source_size", "target", dealt.cast("int").alias("copies"))
