"""Benchmark items inside documents, found by MinHash over windows of the items' own size.

A short item is a tiny part of a long document, so the two have little in common as sets. Items are
therefore partitioned by length, and for every length class documents are read in overlapping windows
of about that length: an item's passage always lies in one window and makes up a good part of it, which
MinHash sees. An item that mostly repeats itself has too few different shingles for that and is looked up by
some of them directly. What is found is verified by exact containment of the item's word shingles.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.columns import unused_names

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: With a fifth of a window in common, all hashes miss once in a million times.
HASHES = 64
#: Items searched for in one pass over the documents; this bounds what is broadcast.
ITEMS_PER_PASS = 50_000
#: Words hashed at a time.
CHUNK_WORDS = 200_000

_PUNCTUATION = string.punctuation.encode()
_MULTIPLIERS = np.random.default_rng(1).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(2).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

COLUMNS = "doc_id bigint, item_id bigint, containment double"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words between ASCII white space, without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, _PUNCTUATION).split()


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))


def _hashes(words: np.ndarray) -> np.ndarray:
    """A hash of every five words in a row, from the words' hashes."""
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(max(0, n), np.uint64)
    for i, place in enumerate(_PLACES):
        total += words[i : i + len(total)] * place
    return (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _word_hashes(words: Iterable[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, count).view(np.uint64)


def _length_class(count: int) -> int:
    return max(1, (count - 1).bit_length())


@dataclass
class ItemIndex:
    """Items by length class, with the MinHash values of each class in order.

    `repetitive` has the items with few different shingles for their length, by shingle hashes in order.
    Made where it is used, as Python's hashes differ between processes.
    """

    ids: list[int]
    shingles: list[set[tuple[bytes, ...]]]
    classes: dict[int, tuple[np.ndarray, np.ndarray]]
    repetitive: tuple[np.ndarray, np.ndarray]

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> ItemIndex:
        ids, sets, rows = [], [], {}
        direct = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for item_id, text in items:
            words = words_of(text)
            if len(words) < SHINGLE_WORDS:
                continue
            hashes = _hashes(_word_hashes(words, len(words)))
            size, different = _length_class(len(hashes)), np.unique(hashes)
            if _length_class(len(different)) < size:
                # A document that holds enough of the item has at least one of these.
                some = different[: len(different) - int(MIN_CONTAINMENT * len(different)) + 1]
                direct.append((some, np.full(len(some), len(ids))))
            else:
                rows.setdefault(size, []).append((len(ids), (hashes[:, None] * _MULTIPLIERS).min(0)))
            ids.append(item_id)
            sets.append(shingles(words))
        classes = {}
        for size, members in rows.items():
            values = np.concatenate([s for _, s in members])
            order = np.argsort(values, kind="stable")
            classes[size] = values[order], np.repeat([n for n, _ in members], HASHES)[order]
        values, items = map(np.concatenate, zip(*direct, strict=True))
        order = np.argsort(values, kind="stable")
        return cls(ids, sets, classes, (values[order], items[order]))

    def candidates(self, words: np.ndarray) -> set[tuple[int, int, int]]:
        """(item, first word, last word) of the windows that share a MinHash value with an item.

        For repetitive items, of the shingles that they share.
        """
        hashes = _hashes(words)
        found: set[tuple[int, int, int]] = set()
        values, items = self.repetitive
        if len(values):
            at = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
            for n in np.flatnonzero(values[at] == hashes):
                last = np.searchsorted(values, hashes[n], side="right")
                found.update((int(item), int(n), int(n) + SHINGLE_WORDS) for item in items[at[n] : last])
        if not self.classes or not len(hashes):
            return found
        smallest, largest = min(self.classes), max(self.classes)
        padding = np.full(-len(hashes) % (1 << largest), np.iinfo(np.uint64).max, np.uint64)
        for multiplier in _MULTIPLIERS:
            low = np.concatenate([hashes * multiplier, padding])
            for size in range(1, largest + 1):
                low = np.minimum(low[0::2], low[1::2])
                if size < smallest or size not in self.classes:
                    continue
                window = np.minimum(low, np.append(low[1:], low[-1]))
                values, items = self.classes[size]
                at = np.minimum(np.searchsorted(values, window), len(values) - 1)
                for n in np.flatnonzero(values[at] == window):
                    last = np.searchsorted(values, window[n], side="right")
                    span = int(n) << size, (int(n) + 2 << size) + SHINGLE_WORDS
                    found.update((int(item), *span) for item in set(items[at[n] : last]))
        return found


@dataclass
class SharedItems:
    """Items sent to the workers. Each worker indexes them once and keeps the index for its later tasks."""

    rows: list[tuple[int, str]]

    @cached_property
    def index(self) -> ItemIndex:
        return ItemIndex.build(self.rows)


def _matches(index: ItemIndex, chunk: list[tuple[int, list[bytes]]]) -> Iterator[tuple[int, int, float]]:
    """The verified items of some documents, given as ids and words."""
    sizes = np.array([len(words) for _, words in chunk])
    ends = np.cumsum(sizes)
    hashes = _word_hashes((w for _, words in chunk for w in words), int(sizes.sum()))
    pairs: dict[int, set[int]] = {}
    for item, start, end in index.candidates(hashes):
        first = int(np.searchsorted(ends, start, side="right"))
        last = int(np.searchsorted(ends, end, side="left"))
        for doc in range(first, min(last, len(chunk) - 1) + 1):
            pairs.setdefault(doc, set()).add(item)
    for doc, items in sorted(pairs.items()):
        there = shingles(chunk[doc][1])
        for item in sorted(items):
            wanted = index.shingles[item]
            share = len(wanted & there) / len(wanted)
            if share >= MIN_CONTAINMENT:
                yield chunk[doc][0], index.ids[item], share


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) where a document holds 0.8 or more of an item's word shingles.

    A shingle is five words in a row; the item's passage has to stand in one place of the document.
    Items of fewer than five words, null and empty texts match nothing. A repeated document or item
    gives a row each time. Only doc_id, item_id and the texts are read, whole. Items are broadcast in
    passes of about ITEMS_PER_PASS; each pass reads the documents once.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col("item_id").cast("long"), "text").where(F.length("text") > 0)
    passes = max(1, -(-wanted.count() // ITEMS_PER_PASS))
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def one_pass(number: int) -> DataFrame:
        own = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        shared = spark.sparkContext.broadcast(SharedItems([tuple(r) for r in own.toLocalIterator()]))

        def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = shared.value.index
            for batch in batches:
                rows, chunk, size = [], [], 0
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    words = words_of(text)
                    if len(words) >= SHINGLE_WORDS:
                        chunk.append((doc_id, words))
                        size += len(words)
                    if size >= CHUNK_WORDS:
                        rows += _matches(index, chunk)
                        chunk, size = [], 0
                rows += _matches(index, chunk) if chunk else []
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "containment"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64", "containment": "float64"}
                )

        return texts.mapInPandas(search, COLUMNS)

    found = one_pass(0)
    for number in range(1, passes):
        found = found.unionByName(one_pass(number))
    return found


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Texts are told apart by a hash of their own, so missing and repeated ids do no harm.
    """
    text_hash = F.xxhash64("text")
    leaks = find_benchmark_items(docs.select(text_hash.alias("doc_id"), "text"), items)
    (helper,) = unused_names(docs, "text_hash")
    leaked = leaks.select(F.col("doc_id").alias(helper)).distinct()
    return docs.withColumn(helper, text_hash).join(leaked, helper, "left_anti").drop(helper)
