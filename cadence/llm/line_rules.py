"""Line-first cleaning: judge every line, keep the good ones, then judge what is left of the text.

Everything here is a column expression over one text, so a table is cleaned in a single scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.columns import unused_names

#: What separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
WORD_CHAR = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

MIN_WORDS = 50
#: Percentage of words in repeated three-word windows above which a text fails.
MAX_REPEATED = 50
#: Share of the characters that cleaning may remove before the text is rejected.
MAX_LOST = 0.5

#: Phrases of page furniture, in lower case. A line holding one fails if it is short.
BOILERPLATE = [
    "all rights reserved",
    "terms of use",
    "privacy policy",
    "cookie",
    "subscribe to",
    "sign up",
    "log in",
    "click here",
    "share this",
    "lorem ipsum",
    "javascript",
]
BOILERPLATE_MAX_CHARS = 120


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def count_of(text: Column, pattern: str) -> Column:
    """How often a pattern occurs."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def duplicate_lines(lines: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    filled = F.filter(lines, lambda line: line.rlike(WORD_CHAR))
    return let(filled, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(word_list: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text, the first one included.

    Windows are compared by a 64-bit hash of their words. They are sorted by hash, so that equal ones
    are neighbours; the places of those are then put in order and each adds the words that the place
    before it did not cover.
    """

    def covered(places: Column) -> Column:
        last = F.size(places) - 1

        def new_words(place: Column, k: Column) -> Column:
            return F.when(k == last, 3).otherwise(F.least(F.lit(3), F.get(places, k + 1) - place))

        return F.aggregate(F.transform(places, new_words), F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        def same(window: Column, k: Column) -> Column:
            return window["hash"].eqNullSafe(F.get(windows, k)["hash"])

        twice = F.filter(windows, lambda w, k: same(w, k - 1) | same(w, k + 1))
        return let(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    def of(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, F.lit(0).cast("long")).otherwise(let(F.sort_array(windows), repeated))

    def hashed(w: Column) -> Column:
        windows = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))
        return F.transform(windows, lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)))

    return let(word_list, lambda w: let(hashed(w), of))


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose: none of the punctuation, navigation and boilerplate rules hits.

    * punctuation: over a tenth of the characters are symbols, or more than every fifth word is followed
      by an exclamation mark;
    * navigation: more than every fifth word is a separator, or a line of under four words ends without
      punctuation;
    * boilerplate: a short line holds one of BOILERPLATE.
    """
    n_chars = F.length(line)
    n_words = count_of(line, r"\S ") + 1
    symbols = count_of(line, SYMBOL) * 10 > n_chars
    marks = line.rlike("[!|»›•]") & (
        (count_of(line, "!") * 5 > n_words) | (count_of(line, "[|»›•]") * 5 > n_words)
    )
    stub = (n_chars < 100) & (n_words < 4) & ~line.rlike(r"[.!?:;,\"'”»)…]\s*$")
    furniture = (n_chars <= BOILERPLATE_MAX_CHARS) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ~(symbols | marks | stub | furniture)


def clean_lines(docs: DataFrame) -> DataFrame:
    """`docs` with what the rules measured, the cleaned text and the verdict.

    Added columns, which replace existing ones of the same name: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under MIN_WORDS words, or over MAX_REPEATED percent of them
    repeated), clean_text (the lines that pass), and kept (not base_failed, and at most MAX_LOST of the
    characters in words were removed). A null text counts as empty: all measures are 0 and it fails.
    Repeated rows are kept, and an empty table gives an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    by_word = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    by_line = let(
        F.split(text, "\n"),
        lambda lines: F.struct(
            duplicate_lines(lines).alias("n_dup_lines"),
            F.array_join(F.filter(lines, lambda x: ~x.rlike(WORD_CHAR) | line_passes(x)), "\n").alias("clean_text"),
        ),
    )
    of_words, of_lines = unused_names(docs, "of_words", "of_lines")
    measured = (
        docs.withColumns({of_words: by_word, of_lines: by_line, "n_symbols": count_of(text, SYMBOL)})
        .withColumns({c: F.col(of_words)[c] for c in ("n_words", "word_chars", "n_repeat_words")})
        .withColumns({c: F.col(of_lines)[c] for c in ("n_dup_lines", "clean_text")})
        .drop(of_words, of_lines)
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.length(F.regexp_replace("clean_text", SPACE + "+", ""))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= (1 - MAX_LOST) * F.col("word_chars"))
    )
