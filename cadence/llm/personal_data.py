"""Personal data found by strict patterns and by weak supervision.

Strict patterns give the certain spans. Looser patterns propose more, and several labelers (number
shape, gazetteers, context) vote on each proposal or abstain. Nobody labels spans by hand: expectation-
maximisation over the votes of the whole corpus estimates how reliable each labeler is and how likely
each combination of votes means personal data, and a classifier trained on that decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.learning import LogisticModel, fit_logistic

KINDS = ("email", "ip", "card", "phone")
#: A proposal needs this probability to count.
ACCEPT = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms: written-out addresses, and groups of digits of any meaning.
_LOOSE_EMAIL = re.compile(r"[\w.+-]{1,64} ?[(\[](?:at|AT)[)\]] ?[\w-]{1,64}(?: ?[(\[](?:dot|DOT)[)\]] ?|\.)[A-Za-z]{2,12}")
_LOOSE_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])")

#: Words that announce a kind of data, shortly before it.
ANNOUNCED = {
    "email": re.compile(r"\b(?:e-?mail|contact|write to|correo|kontakt|courriel)\b", re.IGNORECASE),
    "ip": re.compile(r"\b(?:ip|server|host|address)\b", re.IGNORECASE),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|tarjeta|kreditkarte|carte)\b", re.IGNORECASE),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|teléfono|telefon|téléphone)\b", re.IGNORECASE),
}
#: Words that announce a number of another kind.
OTHERWISE = re.compile(r"(?:\b(?:id|no|nr|version|order|invoice|isbn|token|key|page)\b|[=#/_])\W*$", re.IGNORECASE)
TOP_DOMAINS = {"com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "eu", "uk", "info"}
#: Card issuers: first digits from and to (both included), and the lengths of their card numbers.
ISSUERS = (
    ("4", "4", (13, 16, 19)),  # Visa
    ("51", "55", (16,)),  # Mastercard
    ("2221", "2720", (16,)),  # Mastercard
    ("34", "34", (15,)),  # American Express
    ("37", "37", (15,)),  # American Express
    ("300", "305", (14, 16, 17, 18, 19)),  # Diners Club
    ("36", "36", (14, 15, 16, 17, 18, 19)),  # Diners Club
    ("38", "39", (16, 17, 18, 19)),  # Diners Club
    ("3528", "3589", (16, 17, 18, 19)),  # JCB
    ("6011", "6011", (16, 17, 18, 19)),  # Discover
    ("644", "659", (16, 17, 18, 19)),  # Discover
    ("62", "62", (16, 17, 18, 19)),  # UnionPay
    ("50", "50", (12, 13, 14, 15, 16, 17, 18, 19)),  # Maestro
    ("56", "58", (12, 13, 14, 15, 16, 17, 18, 19)),  # Maestro
)
#: Country calling codes: the short ones, and the first two digits of those with three.
SHORT_CALLING_CODES = (
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 "
    "86 90 91 92 93 94 95 98"
).split()
LONG_CALLING_CODES = "21 22 23 24 25 26 29 35 37 38 42 50 59 67 68 69 80 85 87 88 96 97 99".split()
_CALLING_CODE = re.compile(f"(?:{'|'.join(SHORT_CALLING_CODES)}|(?:{'|'.join(LONG_CALLING_CODES)})[0-9])")
LABELERS = 5


class Span(NamedTuple):
    """Part of a text: characters from `start` to before `end`."""

    start: int
    kind: int
    end: int


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Starts from each @, so that long runs of name characters are read once."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield Span(start, 0, free)
        at = text.find("@", max(free, at + 1))


def strict_spans(text: str) -> list[Span]:
    """The certain spans, by start and then kind.

    Per kind the leftmost matches that do not overlap; those that fail their check (parts of an address up
    to 255, a card's length and check digit, a phone's length) are dropped, and nothing else is tried there.
    """
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        spans += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def proposals(text: str) -> Iterator[Span]:
    """Further places that look like personal data."""
    if "(at)" in text or "[at]" in text or "(AT)" in text or "[AT]" in text:
        yield from (Span(m.start(), 0, m.end()) for m in _LOOSE_EMAIL.finditer(text))
    for m in _LOOSE_NUMBER.finditer(text):
        n = len(_digits(m[0]))
        if n <= 15 or m[0].startswith("("):
            yield Span(m.start(), 3, m.end())
        else:
            yield Span(m.start(), 2, m.end())


def known_card(digits: str) -> bool:
    """Whether an issuer gives out card numbers of this beginning and length."""
    return any(low <= digits[: len(low)] <= high and len(digits) in sizes for low, high, sizes in ISSUERS)


def known_phone(found: str) -> bool:
    """Whether a number begins with a country's calling code after + or 00, or with an area code in brackets."""
    international = re.match(r"\+|\(?00(?=[^0])", found)
    if international:
        return bool(_CALLING_CODE.match(_digits(found[international.end() :])))
    return bool(re.match(r"\([0-9]{2,5}\)", found))


def votes(text: str, span: Span) -> tuple[int, ...]:
    """What each labeler says about a span: 1 for personal data, -1 against, 0 for no opinion."""
    found, kind = text[span.start : span.end], KINDS[span.kind]
    before = text[max(0, span.start - 40) : span.start]
    digits = _digits(found)
    if kind == "email":
        shape = 1 if found.count("@") + found.lower().count("at") == 1 else -1
        known = 1 if found.rpartition(".")[2].lower() in TOP_DOMAINS else 0
    elif kind == "ip":
        shape, known = 1, -1 if digits.startswith("0") else 0
    elif kind == "card":
        shape = 1 if _luhn(digits) else -1
        known = 1 if known_card(digits) else -1
    else:
        shape = 1 if re.search(r"[0-9]{3}[ .-][0-9]{4}$", found) else -1
        known = 1 if known_phone(found) else -1
    around = text[span.start - 1 : span.start] + text[span.end : span.end + 1]
    return (
        shape,
        known,
        1 if ANNOUNCED[kind].search(before) else 0,
        -1 if OTHERWISE.search(before) else 0,
        -1 if any(c.isalnum() or c in "=_/\"'" for c in around) else 1,
    )


def estimate(patterns: np.ndarray, times: np.ndarray, sure: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each pattern of votes means personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth. `sure` gives the share of a pattern's spans that
    strict patterns confirm; the estimate starts there and never falls below.
    """
    truth = np.clip(0.5 * sure + 0.25 * (patterns.mean(1) + 1) * (1 - sure), 0.02, 0.98)
    for _ in range(rounds):
        weight = np.stack([1 - truth, truth]) * times
        prior = np.log((weight.sum(1) + 1) / (weight.sum() + 2))
        logs = np.repeat(prior[:, None], len(patterns), 1)
        for labeler in range(patterns.shape[1]):
            for vote in (-1, 0, 1):
                says = patterns[:, labeler] == vote
                logs[:, says] += np.log((weight[:, says].sum(1) + 0.5) / (weight.sum(1) + 1.5))[:, None]
        after = np.maximum(sure, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30))))
        if np.abs(after - truth).max() < 1e-6:
            break
        truth = after
    return truth


Models = dict[int, LogisticModel]


def fit_span_classifier(docs: DataFrame) -> Models:
    """Trains one classifier per kind on the votes over all texts.

    Votes are counted where the texts are; at most 3 ** LABELERS combinations per kind reach the driver.
    """
    names = ["kind", "votes", "strict", "n"]

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                if text:
                    certain = strict_spans(text)
                    seen.update((s.kind, votes(text, s), True) for s in certain)
                    seen.update((s.kind, votes(text, s), False) for s in _apart(proposals(text), certain))
            yield pd.DataFrame([(k, list(v), s, n) for (k, v, s), n in seen.items()], columns=names)

    counted = (
        docs.select("text")
        .mapInPandas(count, "kind int, votes array<int>, strict boolean, n bigint")
        .groupBy("kind", "votes")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("strict"), F.col("n")).otherwise(0)).alias("sure"))
        .collect()
    )
    models: Models = {}
    for kind in range(len(KINDS)):
        rows = sorted((tuple(r.votes), r.n, r.sure) for r in counted if r.kind == kind)
        if rows:
            patterns, times, sure = np.array([r[0] for r in rows]), *np.array([r[1:] for r in rows], float).T
            models[kind] = fit_logistic(patterns.astype(float), estimate(patterns, times, sure / times), times)
    return models


def _apart(spans: Iterable[Span], certain: list[Span]) -> list[Span]:
    """The spans that touch none of the certain ones (sorted by start), nor each other."""
    starts = [span.start for span in certain]
    reach = list(accumulate((span.end for span in certain), max))
    kept: list[Span] = []
    for span in sorted(spans):
        before = bisect_left(starts, span.end)
        if not (before and reach[before - 1] > span.start) and not (kept and kept[-1].end > span.start):
            kept.append(span)
    return kept


def find_spans(text: str | None, models: Models) -> list[tuple[Span, bool]]:
    """All spans of a whole text, by start and then kind, and whether a strict pattern gave them."""
    if not text:
        return []
    certain = strict_spans(text)
    found = [(span, True) for span in certain]
    for span in _apart(proposals(text), certain):
        model = models.get(span.kind)
        if model and model.predict(np.array([votes(text, span)], float))[0] >= ACCEPT:
            found.append((span, False))
    return sorted(found)


def with_personal_data(docs: DataFrame, models: Models, column: str = "spans") -> DataFrame:
    """`docs` with an array of the personal data in each whole text: kind, start, end and strict.

    Places count characters, the end exclusive. Null and empty texts have an empty array. An existing
    column of that name is replaced, repeated rows are kept, and an empty table gives an empty one.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,strict:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "strict": sure} for s, sure in find_spans(t, models)]
                for t in texts
            ],
            dtype=object,
        )

    return docs.withColumn(column, spans(F.col("text")))


def span_list(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, models: Models) -> DataFrame:
    """`docs` with every span of personal data replaced by its kind in brackets, such as [EMAIL].

    Where spans overlap, one pair of brackets covers them. Null texts stay null.
    """

    def hidden(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for span, _ in find_spans(text, models):
            if span.start >= at:
                parts += [text[at : span.start], f"[{KINDS[span.kind].upper()}]"]
            at = max(at, span.end)
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(hidden)

    return docs.withColumn("text", clean(F.col("text")))
