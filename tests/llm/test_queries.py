"""The corpus jobs over whole tables with odd rows, each against a plain version of what it returns."""

import hashlib
import os
import re
import zlib
from collections import defaultdict
from itertools import combinations
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cadence.llm import queries
from cadence.llm.decontamination import MIN_CONTAINMENT, SHINGLE_WORDS, shingles, words_of
from compare import table_root
from test_line_rules import WORD, expected
from test_mixing import expected_targets
from test_search import plain_spans
from test_simhash import groups, plain_fingerprint

KINDS = ["email", "ip", "card", "phone"]


def table(name):
    return pq.read_table(os.path.join(table_root("odd"), f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def docs():
    return {r["doc_id"]: r for r in table("documents")}


@pytest.fixture()
def run(spark):
    return lambda job: job(spark, table_root("odd")).collect()


@pytest.mark.parametrize(
    "job, threshold", [(queries.document_quality, 0.5), (queries.document_toxicity, 0.7)], ids=["quality", "toxicity"]
)
def test_scores(run, docs, job, threshold):
    got = run(job)
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold)


def test_url_verdicts(run):
    pages = {r["page_id"]: r for r in table("pages")}
    rules = {f"{r.host}{r.path}": r for r in queries.URL_RULES}
    lists = defaultdict(list)

    def parts(url):
        if "://" not in (url or ""):
            return "", ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        assert urlsplit(url).path == path
        return host.lower(), path

    for page in pages.values():
        title = re.search(r"(?is)<title>([^<]*)", page["html"] or "")
        lists[parts(page["url"])[0]].append(bool(title) and title[1].count("|") >= 3)
    got = run(queries.url_verdicts)
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        host, path = parts(pages[r.page_id]["url"])
        fits = [n for n, u in rules.items() if f".{host}".endswith(f".{u.host}") and path.startswith(u.path)]
        rule = max(fits, key=len, default=None)
        listed = sum(lists[host]) / len(lists[host]) > 0.08
        verdict = rules[rule].verdict if rule else "block" if listed else "allow"
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_packed_sequences(run, docs):
    own, at, filled = Tokenizer.from_file(queries.tokenizer_path()), defaultdict(int), defaultdict(list)
    ids = {i: [*own.encode(r["text"] or "", add_special_tokens=False).ids, 1] for i, r in docs.items()}
    for r in sorted(run(queries.packed_sequences), key=lambda r: (r.doc_id, r.start)):
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == at[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        at[r.doc_id] += r.length
        filled[r.sequence_id].append((r.offset, r.length))
    assert at == {i: len(own_ids) for i, own_ids in ids.items()}
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_document_shards(run, docs):
    slots = defaultdict(list)
    for r in run(queries.document_shards):
        text = (docs[r.doc_id]["text"] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 8, zlib.crc32(text), "rows", None)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(24)) and sum(map(len, slots.values())) == len(docs)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_benchmark_leaks(run, docs):
    items = {r["item_id"]: shingles(words_of(r["text"])) for r in table("benchmark")}
    wanted = {}
    for doc_id, r in docs.items():
        there = shingles(words_of(r["text"])) if len(words_of(r["text"])) >= SHINGLE_WORDS else set()
        for item_id, own in items.items():
            if own and len(own & there) >= MIN_CONTAINMENT * len(own):
                wanted[doc_id, item_id] = len(own & there) / len(own)
    got = run(queries.benchmark_leaks)
    assert wanted and len(got) == len(wanted)
    assert {(r.doc_id, r.item_id): r.containment for r in got} == pytest.approx(wanted)


def test_personal_data(run, docs):
    got = run(queries.personal_data)
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        spans = plain_spans(docs[r.doc_id]["text"] or "")
        named = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for _, k, _ in spans) for n in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(r.spans.split(",")) and (r.spans or not named)


def test_near_duplicate_groups(run, docs):
    prints = {i: plain_fingerprint(r["text"]) for i, r in docs.items()}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in run(queries.near_duplicate_groups)}
    classes = groups(links, prints)
    assert got == {i: (f"{p:016x}", classes[i]) for i, p in prints.items()}


def test_line_cleaning(run, docs):
    got = run(queries.line_cleaning)
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        measured = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert measured == expected(docs[r.doc_id]["text"])
        assert not (r.base_failed and r.kept)


def test_whitened_embeddings(run):
    rows = {r["vec_id"]: r["embedding"] for r in table("embeddings")}
    rows = {i: v for i, v in rows.items() if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    x = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in rows.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    got = run(queries.whitened_embeddings)
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c) for i in x for c in range(1, 5))
    for r in got:
        at = r.component - 1
        place = (x[r.vec_id] - total / n) @ vectors[:, at] / np.sqrt(values[at])
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - total) ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs(place), abs=1e-6)
        assert r.explained == pytest.approx(values[at] / values.sum(), rel=1e-4) and r.identity_error <= 1e-4


def test_source_mix(run, docs):
    size = {i: len(WORD.findall(r["text"] or "")) for i, r in docs.items()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, r in docs.items():
        sizes[r["source"]] += size[i]
    targets, got = expected_targets(sizes), run(queries.source_mix)
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        source = docs[r.doc_id]["source"]
        assert r.size == size[r.doc_id] and r.source_size == sizes[source] and 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(targets[source])
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(100, 0.02 * target)


def test_licence_notices(run, docs):
    got = run(queries.licence_notices)
    assert got
    for r in got:
        text = docs[r.doc_id]["text"]
        assert r.notice and r.notice == text[r.start : r.end].strip()
