"""Near-duplicate groups from SimHash fingerprints, with a search that misses no pair.

Each text becomes 64 bits: a bit is set if it is set in over half of the hashes of the text's word
shingles. Fingerprints within a small distance link their documents. The search keeps chosen bits of
each fingerprint in several tables. The choice follows a linear code (covering locality-sensitive
hashing): however up to `radius` differing bits lie, one of the tables keeps none of them, so the pair
meets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.columns import unused_names
from cadence.llm.components import connected_components
from cadence.session import shared_dir

BITS = 64
SEED = 42
#: Documents with the same fingerprint from which on they are not brought together.
COMMON = 1000
#: Buckets of more fingerprints than this are split by further masks instead of compared in full.
MAX_COMPARED = 512

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text over XXH64 of its word shingles, repeats included; 0 without words.

    Words are what blanks, tabs and line breaks separate. A text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[:n].tolist(), ends[len(words) - n :].tolist(), strict=True)
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in pairs), "<u8", n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def covering_masks(radius: int, bits: np.ndarray | None = None) -> list[int]:
    """Masks such that any `radius` bit places are all cleared in at least one of them.

    Each place gets a non-zero vector of radius + 1 bits. The mask of a vector v keeps the places whose
    vector has an odd product with v. Any `radius` vectors leave some v orthogonal to all of them.
    """
    places = np.arange(BITS) if bits is None else bits
    code = np.arange(len(places)) % (2 ** (radius + 1) - 1) + 1
    return [
        sum(1 << int(p) for p, c in zip(places, code, strict=True) if (int(c) & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def near_links(prints: np.ndarray, radius: int, free: np.ndarray | None = None) -> np.ndarray:
    """Links (rows of two indexes) that connect whatever lies within `radius`, directly or in steps.

    `prints` are distinct fingerprints that differ in the places `free` only. A large set is split by
    masks over these places, which halves them every time, until the parts are small.
    """
    free = np.arange(BITS) if free is None else free
    if len(prints) <= MAX_COMPARED or len(free) <= 2 * radius:
        found = []
        for step in range(0, len(prints), MAX_COMPARED):
            part = prints[step : step + MAX_COMPARED]
            i, j = np.nonzero(np.bitwise_count(part[:, None] ^ prints[None, step:]) <= radius)
            found.append(np.column_stack([i, j])[i < j] + step)
        return _forest(np.concatenate(found), len(prints)) if found else np.zeros((0, 2), np.int64)
    found = []
    for mask in covering_masks(radius, free):
        key = prints & np.uint64(mask)
        order = np.argsort(key, kind="stable")
        borders = np.flatnonzero(np.diff(key[order])) + 1
        rest = free[[not mask >> int(p) & 1 for p in free]]
        for group in np.split(order, borders):
            if len(group) > 1:
                found.append(group[near_links(prints[group], radius, rest)])
    return _forest(np.concatenate(found), len(prints)) if found else np.zeros((0, 2), np.int64)


def _forest(links: np.ndarray, n: int) -> np.ndarray:
    """The same connections with fewer than n links: each index with the smallest one it reaches."""
    if not len(links):
        return links.reshape(0, 2)
    root = np.arange(n)
    while True:
        low = np.minimum(root[links[:, 0]], root[links[:, 1]])
        after = root.copy()
        np.minimum.at(after, root[links[:, 0]], low)
        np.minimum.at(after, root[links[:, 1]], low)
        np.minimum.at(after, links.ravel(), np.repeat(low, 2))
        after = after[after]
        if (after == root).all():
            break
        root = after
    moved = np.flatnonzero(root != np.arange(n))
    return np.column_stack([root[moved], moved])


def with_fingerprint(docs: DataFrame, shingle_words: int, column: str = "fingerprint") -> DataFrame:
    """`docs` with the 64-bit fingerprint of each text, as a long; an existing column is replaced."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn(column, fingerprints(F.col("text")))


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) between the ids of distinct fingerprints (columns id, fingerprint).

    The edges connect exactly what lies within `radius`, directly or in steps.
    """
    masks = covering_masks(radius)
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m - 2**64 if m >> 63 else m)) for m in masks])
    tables = prints.select("id", "fingerprint", F.posexplode(keys).alias("table", "key"))
    sorted_ = tables.repartition("table", "key").sortWithinPartitions("table", "key")

    def link(group: pa.Table, table: int) -> np.ndarray:
        ids, values = (group[c].to_numpy() for c in ("id", "fingerprint"))
        free = np.array([p for p in range(BITS) if not masks[table] >> p & 1])
        return ids[near_links(values.view(np.uint64), radius, free)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Goes through the sorted rows, keeping the last bucket open until the next one begins."""
        open_: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table, key = batch["table"].to_numpy(), batch["key"].to_numpy()
            borders = np.flatnonzero((np.diff(table) != 0) | (np.diff(key) != 0)) + 1
            same = open_ and open_[0]["table"][0].as_py() == table[0] and open_[0]["key"][0].as_py() == key[0]
            starts = [0, *borders.tolist(), len(table)]
            found = []
            if open_ and not same:
                found.append(_close(open_, link))
                open_ = []
            sizes = np.diff(starts)
            for n in range(len(sizes)):
                last = n == len(sizes) - 1
                if last or (n == 0 and open_):
                    open_.append(pa.Table.from_batches([batch.slice(starts[n], int(sizes[n]))]))
                    if not last:
                        found.append(_close(open_, link))
                        open_ = []
                elif sizes[n] > 1:
                    found.append(link(batch.slice(starts[n], int(sizes[n])), int(table[starts[n]])))
            yield _edges(found)
        if open_:
            yield _edges([_close(open_, link)])

    return sorted_.mapInArrow(scan, "a bigint, b bigint").distinct()


def _close(parts: list[pa.Table], link) -> np.ndarray:
    whole = pa.concat_tables(parts)
    return link(whole, whole["table"][0].as_py()) if whole.num_rows > 1 else np.zeros((0, 2), np.int64)


def _edges(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def fingerprint_groups(marked: DataFrame, first: Column, radius: int) -> DataFrame:
    """(fingerprint, documents, first, group) of every distinct fingerprint; linked ones share their group.

    `documents` counts those with that fingerprint, and `first` is the least value of a column over them.
    Equal fingerprints are folded into one before the search, so groups of copies cost nothing there.
    """
    prints = marked.groupBy("fingerprint").agg(F.count("*").alias("documents"), F.min(first).alias("first")).checkpoint()
    links = link_fingerprints(prints.select(F.col("fingerprint").alias("id"), "fingerprint"), radius)
    linked = connected_components(links).select(F.col("id").alias("fingerprint"), "component")
    group = F.coalesce("component", "fingerprint").alias("group")
    return prints.join(linked, "fingerprint", "left").select("fingerprint", "documents", "first", group)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most `radius` bits are linked; component_id is the
    smallest doc_id that links reach, the document's own included, and null where none of them has an
    id. Null and empty texts have the fingerprint 0 and are linked like others. Repeated rows are kept, and
    an empty table gives an empty one. Only doc_id and text are read.
    """
    shared_dir(docs.sparkSession)
    marked = with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").checkpoint()
    groups = fingerprint_groups(marked, F.col("doc_id"), radius)
    smallest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "group").select("fingerprint", "documents", "component_id").checkpoint()
    # Documents of a common fingerprint stay where they are. There is one such fingerprint for every
    # COMMON documents at most, so these are few enough to send to every task.
    common = F.broadcast(named.where(F.col("documents") >= COMMON).drop("documents"))
    rare = named.where(F.col("documents") < COMMON).drop("documents")
    found = marked.join(common, "fingerprint").unionByName(
        marked.join(common, "fingerprint", "left_anti").join(rare, "fingerprint")
    )
    return found.select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The document with the smallest doc_id stays. Documents without an id are grouped like others and
    stay only where no other of the group has one. Of repeated rows one stays.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    marked = with_fingerprint(texts, shingle_words).select("doc_id", "text_hash", "fingerprint").checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    chosen = (
        fingerprint_groups(marked, first, radius)
        .groupBy("group")
        .agg(F.min("first").alias("first"))
        .select(F.col("first.doc_id").alias("chosen_id"), F.col("first.text_hash").alias("chosen_hash"))
    )
    (text_hash,) = unused_names(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    here = (hashed[text_hash] == chosen["chosen_hash"]) & hashed["doc_id"].eqNullSafe(chosen["chosen_id"])
    return hashed.join(chosen, here, "left_semi").dropDuplicates([text_hash]).drop(text_hash)
