"""Mixing against targets found by repeated sharing, and the properties of the rounding."""

import random

import pytest

from cadence.llm.mixing import mix_sources


def expected_targets(sizes):
    """Shares the excess of limited sources again until no target is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 3 * sizes[s]}
        for s in over or free:
            target[s] = 3.0 * sizes[s] if over else weight[s] * level
        left -= sum(target[s] for s in over)
        free -= over or free
    return target


def corpus(seed, counts):
    rng = random.Random(seed)
    rows = []
    for source, n in counts.items():
        rows += [(len(rows) + i, source, int(rng.lognormvariate(5, 1.2))) for i in range(n)]
    return rows


def test_sources_come_near_their_targets(spark):
    rows = corpus(1, {"b": 6000, "a": 900, "Z": 40, None: 300, "tiny": 3, "é": 500})
    rows += [(-1, "a", None), (-2, "none", 0), (None, "b", 50), (None, "b", 50)]
    rows += [(7, "a", 90)] * 700
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, source string, size int, target double")
    mixed = mix_sources(docs).collect()
    assert sorted((r.doc_id or 0, r.size) for r in mixed) == sorted((r[0] or 0, r[2] or 0) for r in rows)
    sizes, taken, smallest = {}, {}, {}
    for r in mixed:
        assert 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    targets = expected_targets(sizes)
    for r in mixed:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= (40 if source != "tiny" else 1000), (source, taken[source], target)
    again = mix_sources(docs.repartition(13)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_every_document_has_its_chance(spark):
    """Over many seeds a document occurs as often as its source's ratio says."""
    docs = spark.createDataFrame([(i, "ab"[i % 2], 100 + i) for i in range(32)], "doc_id long, source string, size int")
    total = dict.fromkeys(range(32), 0)
    for seed in range(8):
        for r in mix_sources(docs, seed=seed).collect():
            ratio = r.target / r.source_size
            assert ratio - 1.6 < r.copies < ratio + 1.6
            total[r.doc_id] += r.copies / ratio
    assert 0.3 < min(total.values()) / 8 and max(total.values()) / 8 < 1.7


def test_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size int")
    assert mix_sources(docs).collect() == []
