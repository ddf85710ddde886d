"""The operators that learn from labels, on made-up texts with made-up labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from cadence.llm.learning import fit_logistic, held_out
from cadence.llm.quality import fit_quality, with_quality
from cadence.llm.toxicity import fit_toxicity, read_clause, readings, with_toxicity
from corpus import ODD_TEXTS, prose


def labelled(spark, texts_of_1, texts_of_0, column):
    rows = [(i, t, y, "clash") for i, (t, y) in enumerate([(t, 1) for t in texts_of_1] + [(t, 0) for t in texts_of_0])]
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows], "doc_id long, text string, score string")
    labels = [(i, y) for i, _, y, _ in rows] + [(None, 1), (3, None), (99_999, 0)]
    return docs, spark.createDataFrame(labels, f"doc_id long, {column} int")


def accuracy(scored, labels, column, threshold):
    both = scored.join(labels.where(F.col(column).isNotNull()), "doc_id").where(held_out(F.col("doc_id")))
    right = ((F.col("score") >= threshold).cast("int") == F.col(column)).cast("double")
    return both.agg(F.avg(right)).first()[0]


def test_quality_of_texts_that_were_not_learned(spark):
    junk = [" ".join(w + random.Random(i).choice(["###", "%%%"]) for w in prose(i, 150).split()) for i in range(150)]
    docs, labels = labelled(spark, [prose(1000 + i, 150) for i in range(150)], junk, "quality")
    assert accuracy(with_quality(docs, fit_quality(docs, labels)), labels, "quality", 0.5) > 0.95


def test_quality_is_learned_from_whole_texts(spark):
    # Texts that turn to junk only at their end, made up for the test.
    poor = [prose(i, 5000) + " " + "### %%% " * 100 for i in range(12)]
    docs, labels = labelled(spark, [prose(100 + i, 5000) for i in range(12)], poor, "quality")
    model = fit_quality(docs, labels, dictionary_bytes=3000)
    assert b"###" in model.bad and b"###" not in model.good
    assert max(len(model.good), len(model.bad)) <= 3000


def test_toxicity_of_texts_that_were_not_learned(spark):
    def insulted(seed):
        words = prose(seed, 150).split()
        for i in range(0, 150, 40):
            words[i + seed % 30] = random.Random(seed + i).choice(["idiot", "grumbo" + "xyz"[seed % 3]])
        return " ".join(words)

    docs, labels = labelled(spark, [insulted(i) for i in range(150)], [prose(2000 + i, 150) for i in range(300)], "toxic")
    model = fit_toxicity(docs, labels)
    assert "grum" in dict(model.stems)
    assert accuracy(with_toxicity(docs, model), labels, "toxic", 0.7) > 0.95


def test_grammar_tells_readings_apart():
    assert dict(readings("You are an idiot.", ())) == {("insult", "aimed"): 1}
    assert dict(readings("She is not an idiot", ())) == {("insult", "negated", "aimed"): 1}
    assert dict(readings("The paper wrote idiot. A calm day.", ())) == {("insult", "reported"): 1}
    assert dict(readings("A calm idiotic day, nothing else", ())) == {}
    assert dict(readings(None, ())) == {}
    assert dict(readings("I will kill you.", ())) == {("threat", "aimed"): 1}
    assert dict(readings("You should kill the process.", ())) == {("threat",): 1}
    assert dict(readings("I won't ever hurt any of them; never kill him", ())) == {
        ("threat", "aimed"): 1,
        ("threat", "negated", "aimed"): 1,
    }
    assert dict(readings("They said they would burn it all", ())) == {("threat", "reported"): 1}
    assert dict(readings("Moron, you. Stupid idea of you", ())) == {("insult", "aimed"): 1, ("insult",): 1}


def plainly_read(clause):
    """Every word's marks from the words around it."""
    meant = []
    for i, kind in enumerate(clause):
        scored = kind in ("insult", "suspect", "threat")
        near = [j for j in range(max(0, i - 3), i) if clause[j] == "negation"]
        after = clause[i + 1 : i + (4 if kind == "threat" else 2)]
        marks = {
            "negated": bool(near),
            "reported": "report" in clause[:i],
            "aimed": "target" in after or (kind != "threat" and "target" in clause[:i]),
        }
        meant.append((kind, *(mark for mark, there in marks.items() if scored and there)))
    return meant


def test_transducers_mark_what_the_surroundings_say():
    rng = random.Random(2)
    kinds = ["other", "other", "insult", "suspect", "threat", "target", "negation", "report"]
    for _ in range(3000):
        clause = rng.choices(kinds, k=rng.randint(0, 9))
        assert read_clause([(kind,) for kind in clause]) == plainly_read(clause)


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    for column, fit, apply in (("quality", fit_quality, with_quality), ("toxic", fit_toxicity, with_toxicity)):
        none = spark.createDataFrame([], f"doc_id long, {column} int")
        scores = [r.score for r in apply(docs, fit(docs, none)).collect()]
        assert scores == [0.5] * len(ODD_TEXTS)
        some = spark.createDataFrame([(i, i % 2) for i in range(len(ODD_TEXTS))], none.schema)
        assert all(0 <= r.score <= 1 for r in apply(docs, fit(docs, some)).collect())
        assert apply(docs.limit(0), fit(docs.limit(0), some)).count() == 0


def test_logistic_recovers_a_rule():
    x = np.random.default_rng(0).normal(size=(500, 2))
    model = fit_logistic(x, (x[:, 0] > 0.3).astype(float))
    assert ((model.predict(x) > 0.5) == (x[:, 0] > 0.3)).mean() > 0.97
