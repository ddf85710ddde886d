"""Licence notices found by recognising their sentences.

Known licence sentences are searched for by their words alone, so case, punctuation, line breaks and
comment marks at the start of a line make no difference. What remains of a document is a short sequence
of sentence identifiers, which ordered rules then read: a rule names the identifiers that must follow
each other, with at most a few unknown sentences between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known sentences of public licences and notices. {name} parts match one to eight words.
SENTENCES = {
    "mit-ref": ["Released under the MIT License", "Licensed under the MIT License", "MIT License"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions"
    ],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software"
    ],
    "apache-2-ref": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License)",
        "Released under the Apache License 2.0",
    ],
    "apache-2-comply": ["you may not use this file except in compliance with the License"],
    "gpl-3-ref": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License, version 3",
        "GNU General Public License version 3",
    ],
    "gpl-free": ["This program is free software"],
    "gpl-3-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer"
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"
    ],
    "bsd-name": [
        "Neither the name of {holder} nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission"
    ],
    "bsd-ref": ["Released under the BSD License", "Licensed under the BSD License"],
    "cc-by-ref": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0", "This work by {author} is licensed under CC BY 4.0"],
    "cc-by-sa-ref": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0", "This work by {author} is licensed under CC BY-SA 4.0"],
    "cc-by-nc-ref": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0", "This work by {author} is licensed under CC BY-NC 4.0"],
    "cc0-ref": ["Released under CC0 1.0", "Dedicated to the public domain under CC0 1.0"],
    "gpl-2-ref": [
        "Licensed under the GNU General Public License, version 2",
        "GNU General Public License version 2",
    ],
    "lgpl-2.1-ref": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License version 2.1",
    ],
    "gpl-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation"
    ],
    "lgpl-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation"
    ],
    "version-2": [
        "either version 2 of the License, or (at your option) any later version",
        "version 2 of the License",
    ],
    "version-2.1": [
        "either version 2.1 of the License, or (at your option) any later version",
        "version 2.1 of the License",
    ],
    "mpl-2-ref": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
    ],
    "mpl-2-copy": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"
    ],
    "isc-ref": ["ISC License", "Released under the ISC License", "Licensed under the ISC License"],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "reserved": ["All rights reserved", "All rights reserved by {holder}"],
    "spdx-tag": ["SPDX-License-Identifier"],
}

#: Short identifiers that stand after an SPDX tag, by licence.
SPDX_IDENTIFIERS = {
    "MIT": ["MIT"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "Apache-2.0": ["Apache-2.0"],
    "GPL-2.0": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"],
    "GPL-3.0": ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "LGPL-2.1": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"],
    "MPL-2.0": ["MPL-2.0"],
    "ISC": ["ISC"],
    "CC-BY-4.0": ["CC-BY-4.0"],
    "CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
    "CC0-1.0": ["CC0-1.0"],
}
SENTENCES |= {f"spdx-{licence}": names for licence, names in SPDX_IDENTIFIERS.items()}

#: What a reference to a licence, or "All rights reserved", may follow in the same sentence.
OWNERS = ("Copyright {year and holder}", "(c) {year and holder}", "© {year and holder}")


class Rule(NamedTuple):
    """A licence and the sentences that name it, in order."""

    licence: str
    sentences: tuple[str, ...]


#: Tried in this order at every place; the first that fits wins, so longer readings come first.
RULES = (
    Rule("MIT", ("mit-ref", "mit-grant", "mit-notice")),
    Rule("MIT", ("mit-ref", "reserved", "mit-grant", "mit-notice")),
    Rule("MIT", ("reserved", "mit-grant", "mit-notice")),
    Rule("MIT", ("mit-grant", "mit-notice")),
    Rule("MIT", ("mit-ref",)),
    Rule("BSD", ("reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    Rule("BSD", ("reserved", "bsd-grant", "bsd-source", "bsd-binary")),
    Rule("BSD", ("reserved", "bsd-grant", "bsd-source")),
    Rule("BSD", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    Rule("BSD", ("bsd-grant", "bsd-source", "bsd-binary")),
    Rule("BSD", ("bsd-grant", "bsd-source")),
    Rule("BSD", ("bsd-ref",)),
    Rule("Apache-2.0", ("apache-2-ref", "apache-2-comply")),
    Rule("Apache-2.0", ("apache-2-ref",)),
    Rule("GPL-3.0", ("gpl-free", "gpl-3-terms")),
    Rule("GPL-3.0", ("gpl-3-terms",)),
    Rule("GPL-3.0", ("gpl-3-ref",)),
    Rule("GPL-2.0", ("gpl-free", "gpl-terms", "version-2")),
    Rule("GPL-2.0", ("gpl-terms", "version-2")),
    Rule("GPL-2.0", ("gpl-2-ref",)),
    Rule("LGPL-2.1", ("lgpl-terms", "version-2.1")),
    Rule("LGPL-2.1", ("lgpl-2.1-ref",)),
    Rule("MPL-2.0", ("mpl-2-ref", "mpl-2-copy")),
    Rule("MPL-2.0", ("mpl-2-ref",)),
    Rule("ISC", ("isc-ref", "isc-grant")),
    Rule("ISC", ("isc-grant",)),
    Rule("ISC", ("isc-ref",)),
    Rule("CC-BY-SA-4.0", ("cc-by-sa-ref",)),
    Rule("CC-BY-NC-4.0", ("cc-by-nc-ref",)),
    Rule("CC-BY-4.0", ("cc-by-ref",)),
    Rule("CC0-1.0", ("cc0-ref",)),
    *(Rule(licence, ("spdx-tag", f"spdx-{licence}")) for licence in SPDX_IDENTIFIERS),
    Rule("all-rights-reserved", ("reserved",)),
)

#: Unknown sentences allowed between two sentences of a rule.
MAX_GAP = 2

COLUMNS = "doc_id bigint, licence string, sentences array<string>, start int, end int, notice string"

#: What may stand between two words of a sentence: no blank line and no full stop except after an
#: initial, but a line break with the comment marks or indentation that the next line begins with.
_INSIDE = r"(?:\n(?!\s*\n)(?:[^\w\n]|_)*+|(?!(?<![\W_][^\W_])[.;:!?]\s)[^\w\n]|_)++"
#: The rest of a sentence after its last word. A line may also end without a full stop.
_END = r"(?:[^\w.;:!?\n]|_)*+(?:\n|[.;:!?](?=(?:[^\w\s]|_)*+\s)|[\W_]*+\Z)"
_BETWEEN_WORDS = re.compile(r"[\W_]++")
_LINE_OR_SENTENCE_END = re.compile(r"\n|[.;:!?](?:[^\w\s]|_)*+\s")
_PARAGRAPH_OR_SENTENCE_END = re.compile(r"\n\s*\n|[.;:!?](?:[^\w\s]|_)*+\s")


def _pattern(sentence: str) -> str:
    """The words of a sentence, whatever punctuation, symbols and single line breaks separate them."""
    some_words = rf"[^\W_]++(?:{_INSIDE}[^\W_]++){{0,7}}?"
    parts = re.findall(r"\{[^}]*\}|©|\(c\)|[^\W_]+", sentence)
    return _INSIDE.join(some_words if part[0] == "{" else re.escape(part) for part in parts)


def _group(key: str) -> str:
    """A group that matches every wording of a known sentence."""
    owned = rf"(?:(?:{'|'.join(map(_pattern, OWNERS))}){_INSIDE})?" if key.endswith(("-ref", "reserved")) else ""
    return f"({owned}(?:{'|'.join(map(_pattern, SENTENCES[key]))}))"


_KEYS = list(SENTENCES)
#: A group for each identifier, in the order of _KEYS.
_KNOWN = re.compile(rf"(?<![^\W_])(?:{'|'.join(map(_group, _KEYS))}){_END}", re.IGNORECASE)
#: Every known sentence has one of these; texts without them are not searched.
_MARKS = ("licen", "reserved", "permi", "redistribution", "software", "cc0")


def _begins(text: str, start: int) -> bool:
    """Whether a line or a sentence begins with the word at `start`."""
    before = start
    while before and not text[before - 1].isalnum():
        before -= 1
    return not before or bool(_LINE_OR_SENTENCE_END.search(text, before, start))


def _unknown_sentences(text: str, start: int, end: int) -> int:
    """Sentences between two known ones; counting stops once there are more than MAX_GAP."""
    count, at, fresh = 0, start, True
    for gap in _BETWEEN_WORDS.finditer(text, start, end):
        count += fresh and gap.start() > at
        if count > MAX_GAP:
            break
        fresh = gap.start() == start or bool(_PARAGRAPH_OR_SENTENCE_END.search(gap[0]))
        at = gap.end()
    return count


def known_sentences(text: str) -> Iterator[tuple[int, str, int, int]]:
    """(number of the sentence, identifier, start, end) of each known sentence of a whole text.

    Unknown sentences count in the numbers as far as rules need it.
    """
    lower = text.lower()
    if not any(mark in lower for mark in _MARKS):
        return
    number = at = last = 0
    while found := _KNOWN.search(text, at):
        if not _begins(text, found.start()):
            at = found.start() + 1
            continue
        number += 1 + _unknown_sentences(text, last, found.start())
        at = last = found.end()
        yield number, _KEYS[found.lastindex - 1], found.start(), last


def licence_notices(text: str | None) -> list[tuple[Rule, int, int]]:
    """The rules that fit a text, with the start and end of what they matched, in text order."""
    found = list(known_sentences(text or ""))
    notices, at = [], 0
    while at < len(found):
        for rule in RULES:
            run = found[at : at + len(rule.sentences)]
            near = all(b[0] - a[0] <= MAX_GAP + 1 for a, b in zip(run, run[1:]))
            if near and tuple(key for _, key, _, _ in run) == rule.sentences:
                notices.append((rule, run[0][2], run[-1][3]))
                at += len(run)
                break
        else:
            at += 1
    return notices


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per licence notice of every whole text: the licence, its sentences, place and wording.

    Places count characters, the end exclusive. Texts without a notice, null and empty ones give no
    row; repeated notices and repeated documents give a row each. Only doc_id and text are read.
    """

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "licence", "sentences", "start", "end", "notice"]
        for batch in batches:
            rows = [
                (doc_id, rule.licence, list(rule.sentences), start, end, text[start:end].strip())
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for rule, start, end in licence_notices(text)
            ]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, COLUMNS)
