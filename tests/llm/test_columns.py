"""Callers' columns survive, whatever they are called."""

import corpus_pipeline
from cadence.llm.columns import unused_names
from cadence.llm.decontamination import without_benchmark_items
from cadence.llm.line_rules import clean_lines
from cadence.llm.sharding import assign_shards
from cadence.llm.simhash import without_near_duplicates
from corpus import prose

HELPERS = ["text_hash", "Text_Hash_", "_text_hash", "number", "place", "bucket", "row", "first_row", "of_words", "of_lines"]


def test_columns_named_like_helpers_are_kept(spark):
    schema = "doc_id long, text string, " + ", ".join(f"{c} int" for c in HELPERS)
    docs = spark.createDataFrame([(i, prose(i, 80), *range(len(HELPERS))) for i in range(4)], schema)
    items = spark.createDataFrame([(1, prose(2, 80))], "item_id long, text string")
    for result, rows in [
        (without_near_duplicates(docs), 4),
        (without_benchmark_items(docs, items), 3),
        (assign_shards(docs, ["doc_id"], 2), 4),
        (clean_lines(docs), 4),
    ]:
        got = result.collect()
        assert len(got) == rows
        assert all([r[c] for c in HELPERS] == list(range(len(HELPERS))) for r in got)


def test_unused_names_ignore_case(spark):
    assert unused_names(spark.createDataFrame([], "A int, b int"), "a", "c") == ["a__", "c"]


def test_quality_stage_keeps_a_score_column(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i, 90), -i) for i in range(9)], "doc_id long, text string, score int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_text(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {(r.doc_id, r.score) for r in kept.collect()} == {(i, -i) for i in range(9)}
