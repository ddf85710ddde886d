"""Toxicity by a weighted grammar of finite-state transducers over the words of a clause.

A lexicon maps words to symbols (insult, suspect, threat, target, negation, report, other). Three
transducers then pass over a clause's symbols and are composed into one table: the first marks
what follows a negation, the second what follows a verb of speech, the third insults said of somebody named
before. Another one passes back from the clause's end and marks what is aimed at somebody named after it: a
threat is only aimed in this way ("kill you", but not "you should kill the process"), an insult in either. The
output says how each insult, suspect word or threat is meant, and every such reading has a weight learned
from labelled texts. An insult that is aimed at nobody is a reading too, with a weight of its
own, because labelled texts count as toxic for such insults as well.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from math import log

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.learning import LogisticModel, fit_logistic, labelled_sample

#: Insults known from the start; more are learned from labelled texts.
INSULTS = (
    "clown disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid trash ugly vermin worthless "
    "estúpido idiota imbécil basura dumm idiot abschaum trottel stupide imbécile ordure"
).split()
THREATS = "kill hurt destroy punch stab burn matar golpear töten schlagen tuer frapper".split()
TARGETS = "you your they he she him her them tú usted ustedes du dich dir ihr sie tu toi vous il elle".split()
NEGATIONS = "not never no isn't aren't don't nunca jamás nicht kein keine nie ne jamais pas".split()
REPORTS = "said says wrote called claimed quoted dijo escribió sagte schrieb nannte dit écrit".split()

#: A clause ends here.
CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: Words after a negation that it still covers.
NEGATION_REACH = 3
#: Words from a threat to the one whom it is aimed at, that one included.
TARGET_REACH = 3

Step = tuple[object, tuple]
#: Learned beginnings of words with their symbols.
Stems = tuple[tuple[str, str], ...]
#: The symbols that can score.
INSULTING = ("insult", "suspect")
SCORED = (*INSULTING, "threat")


class Transducer:
    """A finite-state transducer: `table[state, symbol]` gives the next state and the output.

    Symbols are tuples: what a word is, followed by the marks that earlier transducers added. The
    table looks at the first part only, so marks pass through.
    """

    def __init__(self, start: object, table: dict[tuple[object, str], tuple[object, str | None]]):
        self.start, self.table = start, table

    def step(self, state: object, symbol: tuple) -> Step:
        after, mark = self.table.get((state, symbol[0]), (state, None))
        return after, symbol if mark is None else (*symbol, mark)


class Composed(Transducer):
    """Feeds the output of the first transducer to the second."""

    def __init__(self, first: Transducer, second: Transducer):
        super().__init__((first.start, second.start), {})
        self.first, self.second = first, second

    def step(self, state: object, symbol: tuple) -> Step:
        known = self.table.get((state, symbol))
        if known is None:
            a, middle = self.first.step(state[0], symbol)
            b, out = self.second.step(state[1], middle)
            known = self.table[state, symbol] = ((a, b), out)
        return known


def _negation() -> Transducer:
    table = {(left, "negation"): (NEGATION_REACH, None) for left in range(NEGATION_REACH + 1)}
    for left in range(1, NEGATION_REACH + 1):
        table |= {(left, kind): (left - 1, "negated") for kind in SCORED}
        table |= {(left, kind): (left - 1, None) for kind in ("other", "target", "report")}
    return Transducer(0, table)


def _after(opener: str, mark: str, kinds: tuple[str, ...]) -> Transducer:
    """Marks every symbol of these kinds that follows `opener` in the clause."""
    table = {(False, opener): (True, None)}
    return Transducer(False, table | {(True, kind): (True, mark) for kind in kinds})


def _before_target() -> Transducer:
    """For a clause read backwards: marks threats up to TARGET_REACH words before a target, insults right before it."""
    table = {(left, "target"): (TARGET_REACH, None) for left in range(TARGET_REACH + 1)}
    for left in range(1, TARGET_REACH + 1):
        table |= {(left, kind): (left - 1, None) for kind in ("other", "negation", "report")}
        table |= {(left, kind): (left - 1, "aimed" if left == TARGET_REACH else None) for kind in INSULTING}
        table[left, "threat"] = (left - 1, "aimed")
    return Transducer(0, table)


FORWARD = Composed(
    Composed(_negation(), _after("report", "reported", SCORED)), _after("target", "aimed", INSULTING)
)
BACKWARD = _before_target()

#: Every reading that the grammar can give.
READINGS = [
    (kind, *(mark for mark, there in zip(("negated", "reported", "aimed"), marks, strict=True) if there))
    for kind in SCORED
    for marks in np.ndindex(2, 2, 2)
]


@dataclass(frozen=True)
class ToxicityModel:
    stems: Stems
    weights: LogisticModel


@lru_cache(maxsize=4)
def _triggers(stems: Stems) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in {*INSULTS, *THREATS, *dict(stems)}:
        found.add_word(word, len(word))
    found.make_automaton()
    return found


@lru_cache(maxsize=100_000)
def _symbol(word: str, stems: Stems) -> tuple[str]:
    for kind, words in (
        ("insult", INSULTS),
        ("threat", THREATS),
        ("negation", NEGATIONS),
        ("report", REPORTS),
        ("target", TARGETS),
    ):
        if word in words:
            return (kind,)
    return next(((kind,) for stem, kind in stems if len(word) > len(stem) and word.startswith(stem)), ("other",))


def clauses(text: str, stems: Stems) -> list[tuple[int, int]]:
    """Start and end of each clause that holds a word that can score, in the lower-cased text."""
    found: list[tuple[int, int]] = []
    for last, length in _triggers(stems).iter(text):
        first = last - length + 1
        if (found and first < found[-1][1]) or (first and text[first - 1].isalpha()):
            continue
        start = max((text.rfind(c, 0, first) for c in ".!?;:\n"), default=-1) + 1 if not found else found[-1][1]
        if found:
            start = max([start, *(text.rfind(c, start, first) + 1 for c in ".!?;:\n")])
        end = CLAUSE_END.search(text, first)
        found.append((start, end.end() if end else len(text)))
    return found


def read_clause(symbols: list[tuple]) -> list[tuple]:
    """The symbols of a clause with the marks that both passes give them, each mark once."""
    for transducer in (FORWARD, BACKWARD):
        state, marked = transducer.start, []
        for symbol in symbols:
            state, out = transducer.step(state, symbol)
            marked.append(out)
        # The second pass reads backwards, and leaves the clause in its order again.
        symbols = marked[::-1]
    return [tuple(dict.fromkeys(symbol)) for symbol in symbols]


def readings(text: str | None, stems: Stems) -> Counter:
    """How often the grammar gives each reading, over the whole text."""
    text = (text or "").lower()
    counts: Counter = Counter()
    for start, end in clauses(text, stems):
        meant = read_clause([_symbol(word, stems) for word in WORD.findall(text, start, end)])
        counts.update(symbol for symbol in meant if symbol[0] in SCORED)
    return counts


def _features(texts: list[str | None], stems: Stems) -> np.ndarray:
    rows = np.zeros((len(texts), len(READINGS) + 1))
    for i, text in enumerate(texts):
        counts = readings(text, stems)
        if counts:
            rows[i, :-1] = [min(1.0, counts[r]) for r in READINGS]
            rows[i, -1] = log(1 + sum(counts.values()))
    return rows


def _contexts(texts: list[str]) -> Counter:
    """Per word, how many different words it follows. Copies of a text repeat these, and add nothing."""
    seen: set[int] = set()
    counts: Counter = Counter()
    for text in texts:
        before = ""
        for word in WORD.findall(text.lower()):
            pair = hash((before, word))
            if pair not in seen:
                seen.add(pair)
                counts[word] += 1
            before = word
    return counts


def _beginnings(contexts: Counter, among: Counter | None = None) -> Counter:
    """Contexts summed over the words that go on after each beginning of 4 to 8 letters."""
    counts: Counter = Counter()
    for word, n in contexts.items():
        for size in range(4, min(8, len(word) - 1) + 1):
            if among is None or word[:size] in among:
                counts[word[:size]] += n
    return counts


def learn_stems(sample: list[tuple[str, int]]) -> dict[str, str]:
    """Beginnings of words that toxic texts use far more often than chance, and their symbol.

    The surest beginning is taken first and rules out those that it begins or that begin it. One
    that other texts never use marks an insult, the others only make a word suspect.
    """
    toxic = _contexts([t for t, y in sample if y])
    rest = _contexts([t for t, y in sample if not y])
    if not toxic or not rest:
        return {}
    share = toxic.total() / (toxic.total() + rest.total())
    used = Counter({stem: n for stem, n in _beginnings(toxic).items() if n >= 4})
    innocent = _beginnings(rest, used)
    needed = log(len(used) * 100 + 1)

    def surprise(stem: str) -> float:
        t, n = used[stem], innocent[stem]
        if t * (1 - share) <= 3 * n * share:
            return 0.0  # less than three times as frequent as in other texts
        return t * log(t / (t + n) / share) + (n * log(n / (t + n) / (1 - share)) if n else 0.0)

    stems: dict[str, str] = {}
    for gain, stem in sorted(((-surprise(s), s) for s in used)):
        if -gain < needed:
            break
        if not any(stem.startswith(s) or s.startswith(stem) for s in stems):
            stems[stem] = "suspect" if innocent[stem] else "insult"
    return stems


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_class: int = 3000
) -> ToxicityModel:
    """Learns further insults and the weight of every reading from a labelled sample.

    The sample has at most `rows_per_class` documents of either class, with their whole texts.
    """
    sample = labelled_sample(docs, labels, label, rows_per_class)
    stems = tuple(sorted(learn_stems(sample).items()))
    target = np.array([float(y) for _, y in sample])
    return ToxicityModel(stems, fit_logistic(_features([t for t, _ in sample], stems), target))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """`docs` with the probability, 0 to 1, that each whole text is toxic.

    An existing column of that name is replaced, repeated rows are kept, and an empty table gives an
    empty one. Null and empty texts score like any text without a
    matched clause. Without usable labels every score is 0.5.
    """
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        m = shared.value
        return pd.Series(m.weights.predict(_features(list(texts), m.stems)))

    return docs.withColumn(column, score(F.col("text")))
