"""URL filter, benchmark search, licences and personal data against plain versions."""

import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import decontamination, url_filter
from cadence.llm.decontamination import find_benchmark_items, shingles, without_benchmark_items, words_of
from cadence.llm.licences import SENTENCES, licence_notices, scan_licences
from cadence.llm.personal_data import fit_span_classifier, known_card, known_phone, redact, strict_spans, with_personal_data
from cadence.llm.queries import URL_RULES
from corpus import ODD_TEXTS, prose


def test_cascade_is_exact_for_every_key():
    rng = np.random.default_rng(3)
    first, second = (rng.integers(0, 2**63, 30_000).astype(np.uint64) for _ in range(2))
    for share in (0.0, 0.001, 0.3, 0.9, 1.0):
        listed = rng.random(30_000) < share
        levels = url_filter.build_levels(first, second, listed)
        assert (url_filter.in_cascade(levels, first, second) == listed).all()


def test_urls_are_judged_by_rule_or_list(spark, monkeypatch):
    urls = {
        "http://WWW.Example.ORG/es/1?x=/en": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", "com/de/", "block"),
        "http://free-pills.net/fr/": ("free-pills.net", "/fr/", None, "block"),
        "http://pillsfree.net/": ("pillsfree.net", "/", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "://?": ("", "", None, "allow"),
        "x://h\n/p\n": ("h\n", "/p\n", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash", 1) for u in [*urls, *urls]], "url string, verdict string, listed int")
    blocked = spark.createDataFrame([("free-pills.net",), ("example.com",), ("unseen.net",), (None,)], "host string")
    for limit in (10**9, 1):
        monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", limit)
        monkeypatch.setattr(url_filter, "KEYS_PER_SHARD", 3)
        got = url_filter.judge_urls(pages, blocked, URL_RULES).collect()
        assert len(got) == 2 * len(urls) and all(r.listed == 1 for r in got)
        assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    assert url_filter.judge_urls(pages.limit(0), blocked, URL_RULES).count() == 0


def test_keys_that_share_one_hash_are_told_apart():
    listed = np.array([True, False] * 50)
    same, own = np.full(100, 7, np.uint64), np.arange(100, dtype=np.uint64)
    for hashes in ((same, own * np.uint64(3)), (own, same)):
        levels = url_filter.build_levels(*hashes, listed)
        assert (url_filter.in_cascade(levels, *hashes) == listed).all()
    with pytest.raises(ValueError, match="same hashes"):
        url_filter.build_levels(same, same, listed)


def test_hosts_of_link_lists(spark):
    lists, text = "<TITLE>a | b\n | c | d</title>", "<title>News | Today</title> | | | |"
    pages = [("http://a.org/1", lists), ("http://A.org/2", text), ("http://b.org/", text), ("http://b.org/", None)]
    found = url_filter.link_list_hosts(spark.createDataFrame(pages + [(None, lists)], "url string, html string"))
    assert sorted(r.host for r in found.collect()) == ["", "a.org"]


def test_benchmark_items_inside_documents(spark, monkeypatch):
    items = {i: prose(500 + i, 12 + 9 * i) for i in range(12)} | {90: None, 91: "too short", 92: ""}
    items |= {20 + n: " ".join(prose(600 + n, 12).split()[: 5 + n]) for n in range(5)}
    changed = items[9].split()
    changed[40] = "other"
    texts = [*ODD_TEXTS, *(prose(i, 3000 + i) for i in range(3))]
    texts += [f"{prose(50 + i, 700 * i + 3)}\n{items[i].upper()} {prose(70 + i, 900)}" for i in range(12)]
    texts += [" ".join([prose(33, 400), *changed, prose(34, 400)]), items[3] + " " + items[4], items[5], items[5]]
    texts += [f"{prose(80 + i, 400 + i)} {items[20 + i % 5]} {prose(120 + i, 300)}" for i in range(40)]
    wanted = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in items.items()
        if (own := shingles(words_of(item))) and len(own & shingles(words_of(text))) >= 0.8 * len(own)
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for per_pass in (50_000, 5):
        monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", per_pass)
        got = find_benchmark_items(docs, bench).collect()
        assert {(r.doc_id, r.item_id) for r in got} == wanted and len(got) == len(wanted) >= 17
    assert find_benchmark_items(docs, bench.limit(0)).count() == 0
    clean = {t for d, t in enumerate(texts) if d not in {d for d, _ in wanted}}
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert {r.text for r in without_benchmark_items(unnamed, bench).collect()} == clean


def test_benchmark_items_that_repeat_themselves(spark):
    items = [(i, " ".join([f"word{i}"] * 68)) for i in range(60)]
    items += [(i, " ".join(f"w{i} x y".split() * 20)) for i in range(60, 120)]
    texts = [(i, " ".join([*(f"a{i}b{n}" for n in range(300)), item, *(f"c{i}d{n}" for n in range(300))])) for i, item in items]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i, _ in items]


def test_licence_sentences_in_order(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:\n* Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer."
    )
    texts = [f"{prose(1, 30)}\nReleased under the MIT License.\n{prose(2, 30)}", bsd, "ALL### rights%%% reserved.***", "a mit license holder", *ODD_TEXTS]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    got = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert {k: r.licence for k, r in got.items()} == {0: "MIT", 1: "BSD", 2: "all-rights-reserved"}
    assert got[1].sentences == ["bsd-grant", "bsd-source"]
    assert texts[0][got[0].start : got[0].end] == got[0].notice == "Released under the MIT License."


def test_licence_sentences_wrapped_over_lines():
    def full(*keys):
        return [f"{SENTENCES[key][0]}." for key in keys]

    # The holder is made up for the test.
    owner = "Copyright (c) 2024, Example Holder"
    mit = ["MIT License", owner, *full("mit-grant", "mit-notice")]
    bsd = [owner + "\nAll rights reserved.", *full("bsd-grant"), *(f"{i}. {t}" for i, t in enumerate(full("bsd-source", "bsd-binary"), 1))]
    gpl = [" ".join(full("gpl-free", "gpl-3-terms")).replace("software.", "software:")]
    for licence, paragraphs, count in (("MIT", mit, 3), ("BSD", bsd, 4), ("GPL-3.0", gpl, 2)):
        for width in (40, 72, 80):
            for mark in ("", "# ", " * ", "// ", ";; "):
                lines = [line for p in paragraphs for part in p.split("\n") for line in [*textwrap.wrap(part, width), ""]]
                text = f"{prose(1, 30)}\n\n" + "\n".join(mark + line for line in lines) + f"\n{prose(2, 30)}"
                assert [(r.licence, len(r.sentences)) for r, _, _ in licence_notices(text)] == [(licence, count)]
    assert not licence_notices("Released under the. MIT License of old") + licence_notices("All rights\n\nreserved")


def test_licence_sentences_with_year_and_holder():
    # Holders and authors are made up for the test.
    notices = {
        "Copyright 2024 Acme, all rights reserved": "all-rights-reserved",
        "Copyright (c) 2019-2024 by the Example Holders\nAll rights reserved.": "all-rights-reserved",
        "© 2024 Acme Inc., all rights reserved.": "all-rights-reserved",
        "(C) Acme - Licensed under the MIT License.": "MIT",
        "All rights reserved by Acme.": "all-rights-reserved",
        "This work by A. Writer is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    }
    for notice, licence in notices.items():
        text = f"{prose(1, 30)}\n{notice}\n\n{prose(2, 30)}"
        assert [(r.licence, text[a:b].strip()) for r, a, b in licence_notices(text)] == [(licence, notice)]
    assert not licence_notices("Copyright one two three four five six seven eight nine all rights reserved")
    bsd = ". ".join(SENTENCES[key][0] for key in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name"))
    assert licence_notices(bsd.format(holder="Acme"))[0][0].sentences[-1] == "bsd-name"


def test_licence_headers_of_source_files():
    # Program names are made up for the test.
    published = "as published by the Free Software Foundation"
    change = "you can redistribute it and/or modify it under the terms of the GNU"
    later = "of the License, or (at your option) any later version."
    headers = {
        f"Foo is free software: {change} General Public License {published}, either version 3 {later}": "GPL-3.0",
        f"Foo is free software; {change} General Public License {published}; either version 2 {later}": "GPL-2.0",
        f"This program is free software; {change} General Public License {published}; version 2 of the License.": "GPL-2.0",
        f"This library is free software; {change} Lesser General Public License {published}; either version 2.1 {later}": "LGPL-2.1",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
        f"ISC License\n\nCopyright (c) 2024, Example Holder\n\n{SENTENCES['isc-grant'][0]}.": "ISC",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "SPDX-License-Identifier: MIT": "MIT",
    }
    for header, licence in headers.items():
        for mark in ("", "# ", " * ", "// "):
            lines = [line for part in header.split("\n") for line in textwrap.wrap(part, 74) or [""]]
            text = "\n".join(mark + line for line in lines) + f"\n\n{prose(3, 40)}"
            assert [r.licence for r, _, _ in licence_notices(text)] == [licence], text
    assert [r.licence for r, _, _ in licence_notices("/* SPDX-License-Identifier: ISC */\nint a;")] == ["ISC"]
    assert not licence_notices("The software came from MIT.\nMIT\nISC. Version 2 of the License")


def test_issuers_and_calling_codes():
    # Well-known test card numbers and made-up phone numbers.
    cards = {"4111111111111111": True, "378282246310005": True, "3782822463100051": False, "5555555555554444": True}
    cards |= {"2221000000000009": True, "2220999999999999": False, "30569309025904": True, "9999999999999995": False}
    assert {digits: known_card(digits) for digits in cards} == cards
    phones = {"+1 212 555 0100": True, "+49 30 5550100": True, "+353 1 555 0100": True, "+28 555 0100 00": False}
    phones |= {"0049 30 5550100": True, "(030) 555 0100": True, "030 555 0100": False, "0000 5550100": False}
    assert {number: known_phone(number) for number in phones} == phones


#: The strict patterns, written plainly.
PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == 1:
            return all(int(part) <= 255 for part in found.split("."))
        if kind == 2:
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == 0 or 10 <= len(digits) <= 15

    return sorted((m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if fits(k, m[0]))


#: Made-up personal data, some of it broken on purpose.
PERSONAL = [
    "a@b.co a@b c@d.e@f.g.h --x+1@y-z.org. @@a@a.a",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 4111111111111111",
    "+1 (017) 555-7713 ++49 30 1234567 +12 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    "mail ümlaut@exämple.com \U0001f600 x@y.zz",
]


def test_strict_spans_match_plain_patterns(spark):
    texts = [*PERSONAL, *(t for t in ODD_TEXTS if t and len(t) < 1000), " ".join(PERSONAL)]
    assert all([tuple(s) for s in strict_spans(t)] == plain_spans(t) for t in texts)


def test_spans_of_a_table_and_redaction(spark):
    texts = [*PERSONAL, *ODD_TEXTS, *["card 4111111111111111 here"] * 30, "card 4111111111111111 4111111111111111."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    models = fit_span_classifier(docs)
    for r in with_personal_data(docs, models).collect():
        strict = [(s.start, s.end) for s in r.spans if s.strict]
        assert strict == [(a, b) for a, _, b in plain_spans(texts[r.doc_id] or "")]
    clean = {r.doc_id: r.text for r in redact(docs, models).collect()}
    assert clean[len(texts) - 2] == "card [CARD] here"
    assert clean[texts.index(None)] is None and clean[texts.index("word")] == "word"
    empty = docs.limit(0)
    assert with_personal_data(empty, fit_span_classifier(empty)).select(F.col("spans")).count() == 0
