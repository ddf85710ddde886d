"""Packing of tokenised documents into training sequences of one length.

Most documents stay whole. Lengths fall into classes; combinations of up to four classes that fill a
sequence are enumerated, and non-negative least squares finds how often to use each, given how many
documents of each class there are. The counts are rounded down, and the documents left over fill the
remaining gaps and sequences greedily, cut where a sequence is full.

This happens inside each partition, block by block, so nothing is shuffled and memory is bounded.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern above knows it, in runs that need care.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Length classes per sequence, and documents per combination at most.
CLASSES = 64
DEEPEST = 4
#: Tokens that are packed together.
BLOCK_TOKENS = 4_000_000
ROWS_PER_BATCH = 2000

COLUMNS = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


class Piece(NamedTuple):
    """Part of a document: `ids` start at token `start` of the document's `total` tokens."""

    doc_id: int | None
    start: int
    total: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:size]), self._replace(start=self.start + size, ids=self.ids[size:])


@lru_cache(maxsize=2)
def load_tokenizer(content: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from the JSON file of its vocabulary.

    Ids are merge ranks in these files. Each byte is written as one character: printable ones as
    themselves, the others as the characters from 256 on, in order.
    """
    parsed = json.loads(content)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in k): v for k, v in parsed["model"]["vocab"].items() if k not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def tokenize(tokenizer: tiktoken.Encoding, text: str | None, end_id: int) -> np.ndarray:
    """Ids of a whole text and the closing id; a null text is empty.

    Very long runs of white space exceed the splitting pattern's stack, so they are cut out first, where the
    pattern would cut them: before their last character, or at their end if no word follows.
    """
    text = text or ""
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        word_follows = run.end() < len(text) and not text.startswith(tuple(tokenizer.special_tokens_set), run.end())
        end = run.end() - word_follows
        parts.append(_encode(tokenizer, text[at : run.start()]))
        parts.append(np.array(tokenizer._encode_single_piece(text[run.start() : end]), np.uint32))
        at = end
    return np.concatenate([*parts, _encode(tokenizer, text[at:]), [end_id]]).astype("<u4")


def _encode(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    return tokenizer.encode_to_numpy(text, allowed_special="all", disallowed_special=())


@lru_cache(maxsize=2)
def combinations(classes: int = CLASSES, deepest: int = DEEPEST) -> np.ndarray:
    """Every multiset of at most `deepest` classes that fills a sequence: how often each class occurs."""
    found: list[np.ndarray] = []

    def extend(chosen: list[int], left: int) -> None:
        if not left:
            found.append(np.bincount(chosen, minlength=classes + 1)[1:])
        elif len(chosen) < deepest:
            for c in range(chosen[-1] if chosen else 1, left + 1):
                if c == left or (2 * c <= left and len(chosen) + 2 <= deepest):
                    extend([*chosen, c], left - c)

    extend([], classes)
    return np.array(found).T


def solve_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Non-negative least squares by an active set: x >= 0 with a @ x closest to b."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * max(1.0, b.max(initial=0)):
            break
        used[best] = True
        while used.any():
            at = np.flatnonzero(used)
            trial = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (trial > 1e-9).all():
                x[:] = 0
                x[at] = trial
                break
            falling = trial <= 1e-9
            step = np.min(x[at][falling] / np.maximum(x[at][falling] - trial[falling], 1e-12))
            x[at] += step * (trial - x[at])
            used[at[(x[at] <= 1e-9) & falling]] = False
            x[~used] = 0
    return x


def pack_block(pieces: list[Piece], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences from pieces of at most `window` tokens, and pieces of less than one sequence left."""
    width = window // CLASSES
    by_class: list[list[Piece]] = [[] for _ in range(CLASSES + 1)]
    for piece in pieces:
        by_class[-(-len(piece.ids) // width)].append(piece)
    recipes = combinations()
    counts = solve_counts(recipes.astype(float), np.array([len(c) for c in by_class[1:]], float))
    sequences: list[list[Piece]] = []
    for recipe in np.flatnonzero(counts >= 1):
        parts = [c + 1 for c in np.flatnonzero(recipes[:, recipe]) for _ in range(recipes[c, recipe])]
        for _ in range(int(counts[recipe])):
            if any(len(by_class[c]) < parts.count(c) for c in parts):
                break
            sequences.append([by_class[c].pop() for c in parts])
    rest = deque(piece for group in reversed(by_class) for piece in group)
    gaps = sum(window - sum(len(p.ids) for p in s) for s in sequences)
    spare = sum(len(p.ids) for p in rest)
    while sequences and spare < gaps:
        broken = sequences.pop()
        size = sum(len(p.ids) for p in broken)
        gaps, spare = gaps - (window - size), spare + size
        rest.extend(broken)
    open_ = [*sequences]
    while spare - gaps >= window:
        open_.append([])
        gaps += window
    for sequence in open_:
        free = window - sum(len(p.ids) for p in sequence)
        while free:
            piece = rest.popleft()
            if len(piece.ids) > free:
                piece, tail = piece.cut(free)
                rest.appendleft(tail)
            sequence.append(piece)
            free -= len(piece.ids)
    return open_, list(rest)


def close(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """The last tokens of a partition, in sequences whose lengths are powers of two: no padding."""
    left, sequences = deque(pieces), []
    total = sum(len(p.ids) for p in pieces)
    while total:
        free = min(window, 1 << (total.bit_length() - 1))
        total -= free
        sequences.append([])
        while free:
            piece = left.popleft()
            if len(piece.ids) > free:
                piece, tail = piece.cut(free)
                left.appendleft(tail)
            sequences[-1].append(piece)
            free -= len(piece.ids)
    return sequences


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: its tokens and its place in a sequence of `window` tokens.

    Every token, with `end_id` after each document, lies in exactly one piece. Sequences are full,
    except for the last ones of a partition, whose lengths are powers of two. `token_ids` are unsigned
    32-bit little-endian numbers. Null and empty texts consist of `end_id`; an empty table gives no
    row. Only doc_id and text are read. The tokenizer file is read by the driver and sent along.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        sequence_id = TaskContext.get().partitionId() << 33
        pool: list[Piece] = []
        pooled = 0
        out: list[tuple] = []

        def emit(sequences: list[list[Piece]]) -> None:
            nonlocal sequence_id
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    out.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.total, sequence_id, offset))
                    offset += len(p.ids)
                sequence_id += 1

        def flush(least: int) -> Iterator[pa.RecordBatch]:
            while len(out) >= max(1, least):
                yield _batch(out[:ROWS_PER_BATCH])
                del out[:ROWS_PER_BATCH]

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokenize(tokenizer, text.as_py(), end_id)
                piece = Piece(doc_id, 0, len(ids), ids)
                while len(piece.ids) >= window:
                    full, piece = piece.cut(window)
                    emit([[full]])
                    yield from flush(ROWS_PER_BATCH)
                if len(piece.ids):
                    pool.append(piece)
                    pooled += len(piece.ids)
                if pooled >= BLOCK_TOKENS:
                    sequences, pool = pack_block(pool, window)
                    pooled = sum(len(p.ids) for p in pool)
                    emit(sequences)
                    yield from flush(ROWS_PER_BATCH)
        sequences, pool = pack_block(pool, window)
        emit(sequences + close(pool, window))
        yield from flush(1)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(pack, COLUMNS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
