"""Small made-up documents for the corpus tests, odd ones included."""

import random

WORDS = "river stone lamp green walk under bright table seven cloud paper quiet garden window market".split()


def prose(seed: int, n_words: int) -> str:
    """Invented sentences."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "s", "er", "ly"]) for _ in range(n_words)]
    for i in range(8, n_words, 9):
        words[i] += rng.choice([".", ".\n", ","])
    return " ".join(words) + "."


#: Null, empty, blank, one word, odd white space, other scripts, one very long word, symbols.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "two\x0bwords\x0c",
    "naïve — 漢字 \U0001f600 ÉCOLE",
    "x" * 30_000,
    "1" * 20_000,
    "#$%&*|<>\n\n\n",
    "a b c a b c a b c",
    "   wide space",
    "line\r\nline\r\nline",
]
