import re
from collections import Counter

from pyspark.sql import functions as F

from cadence.llm.line_rules import clean_lines
from corpus import ODD_TEXTS, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_a_plain_count(spark):
    texts = [*ODD_TEXTS, prose(1, 200), prose(2, 60) + "\n" + prose(2, 60), "a b " * 100, prose(3, 4000)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = clean_lines(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert len(got) == len(texts)
    for r in got:
        measured = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert measured == expected(texts[r.doc_id]), texts[r.doc_id]


def test_lines_of_page_furniture_go_and_prose_stays(spark):
    good = prose(4, 120)
    menu = "Home | News | About | Contact | Help"
    junk = "\n".join(["### buy%%% now*** $$$ cheap&&&"] * 2 + ["OFFER!! OFFER!! TODAY!!"] * 30)
    docs = spark.createDataFrame([(1, good), (2, f"{menu}\n{good}"), (3, f"{good}\n{junk} {prose(5, 90)}!!\n" + menu * 40)], "doc_id long, text string")
    got = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert got[1].kept and got[1].clean_text == good
    assert got[2].kept and got[2].clean_text == good
    assert not got[3].kept


def test_empty_table(spark):
    assert clean_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_plan_stays_in_the_jvm(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = clean_lines(docs).select(F.col("kept"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
