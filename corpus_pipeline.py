"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_root) that works on all documents its predecessor kept.
`run` writes every stage's result as Parquet into the session's shared folder and reads it again for the
next one, so a lost executor never reaches back over more than one stage. A stage's folder is removed when the
next one is complete; the last one stays, as the result is read from it. The data root holds
`documents`, `labels` and `benchmark`.

Repeated rows, null and empty texts and further columns are handled as the operators state. An empty table
gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import unused_names
from cadence.llm.decontamination import without_benchmark_items
from cadence.llm.packing import pack_documents
from cadence.llm.personal_data import fit_span_classifier, redact
from cadence.llm.quality import fit_quality, with_quality
from cadence.llm.queries import tokenizer_path
from cadence.llm.simhash import without_near_duplicates
from cadence.session import remove_folder, shared_dir
from cadence.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = fit_quality(read_table(spark, data_root, "documents"), read_table(spark, data_root, "labels"))
    (score,) = unused_names(docs, "score")
    return with_quality(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return without_near_duplicates(docs, shingle_words=3, radius=3).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drops the documents that contain a benchmark item."""
    return without_benchmark_items(docs, read_table(spark, data_root, "benchmark")).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Replaces personal data by its kind, and brings the character counts up to date."""
    hidden = redact(docs, fit_span_classifier(docs))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Packs the tokenised documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Applies all stages to the documents of a data root; the last stage's result is returned."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs, before = read_table(spark, data_root, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_root).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_folder(spark, before)
        before = path
    return docs
