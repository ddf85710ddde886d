import random
from itertools import combinations

import xxhash

from cadence.llm.components import connected_components
from cadence.llm.simhash import covering_masks, fingerprint, link_fingerprints, near_duplicates, without_near_duplicates
from corpus import ODD_TEXTS, prose

SPACES = " \t\n\x0b\x0c\r"


def plain_fingerprint(text, n=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in SPACES:
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    """Smallest node reachable from each one."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprint_matches_its_definition():
    for text in [*ODD_TEXTS, *(prose(s, 40 + s) for s in range(20))]:
        assert fingerprint(text, 3) == plain_fingerprint(text), text


def test_masks_clear_every_choice_of_three_bits():
    masks = covering_masks(3)
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in combinations(range(64), 3))


def test_links_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    centre = rng.getrandbits(64)
    values |= {centre ^ sum(1 << b for b in rng.sample(range(40), rng.randint(0, 4))) for _ in range(1500)}
    values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in list(values)[:200]}
    ids = dict(enumerate(sorted(values)))
    pairs = [(a, b) for a, b in combinations(ids, 2) if (ids[a] ^ ids[b]).bit_count() <= 3]
    rows = [(i, v - 2**64 if v >> 63 else v) for i, v in ids.items()]
    links = link_fingerprints(spark.createDataFrame(rows, "id long, fingerprint long"), 3).collect()
    assert all((ids[r.a] ^ ids[r.b]).bit_count() <= 64 for r in links)
    assert groups([(r.a, r.b) for r in links], ids) == groups(pairs, ids)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, n) for n in range(300, 340)]
    edges = [*chain, *star, (9, 9), (5, 6), (6, 5), (5, 6)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    wanted = groups([e for e in edges if e[0] != e[1]], {n for e in edges for n in e if n != 9})
    assert got == wanted


def test_groups_of_copies_near_copies_and_odd_texts(spark):
    text = prose(8, 400)
    texts = [*ODD_TEXTS, text, text, text + " end", prose(9, 400), text.upper()]
    docs = spark.createDataFrame([(50 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {50 - i: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {k: r.component_id for k, r in got.items()} == groups(links, prints)
    assert {k: r.fingerprint % 2**64 for k, r in got.items()} == prints
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0


def test_one_document_of_each_group_stays(spark):
    a, b, c = (prose(seed, 300) for seed in (21, 22, 23))
    rows = [(5, a), (5, a), (5, b), (3, b + " end"), (None, a), (None, c), (None, c + " end"), (9, None), (8, ""), (7, "word")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got in (sorted([(5, a), (3, b + " end"), (None, t), (8, ""), (7, "word")], key=str) for t in (c, c + " end"))
    assert without_near_duplicates(docs.limit(0)).count() == 0
