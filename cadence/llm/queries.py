"""Corpus jobs over a data root with `documents`, `labels`, `pages`, `benchmark` and
`embeddings` as Parquet.

Each takes (spark, data_root), applies one operator to a whole table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.decontamination import find_benchmark_items
from cadence.llm.learning import held_out
from cadence.llm.licences import scan_licences
from cadence.llm.line_rules import WORD_CHAR, clean_lines, count_of
from cadence.llm.mixing import mix_sources
from cadence.llm.packing import pack_documents
from cadence.llm.personal_data import KINDS, fit_span_classifier, span_list, with_personal_data
from cadence.llm.quality import fit_quality, with_quality
from cadence.llm.sharding import assign_shards
from cadence.llm.simhash import near_duplicates
from cadence.llm.toxicity import fit_toxicity, with_toxicity
from cadence.llm.url_filter import PathRule, judge_urls, link_list_hosts
from cadence.llm.whitening import fit_whitening, whiten
from cadence.sources.tables import read_table

SHARDS = 24
URL_RULES = [
    PathRule("allow", "org", "/"),
    PathRule("block", "example.org", "/es/"),
    PathRule("block", "example.org", "/en/1"),
    PathRule("allow", "com", "/fr/"),
    PathRule("block", "com", "/de/"),
]


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _verdict(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is good text; 0.5 and above counts as good."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return _verdict(with_quality(docs, fit_quality(docs, read_table(spark, root, "labels"))), 0.5)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its licence, place and wording."""
    return scan_licences(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by path rules and a block list of the hosts that offer lists of links."""
    pages = read_table(spark, root, "pages")
    judged = judge_urls(pages.select("page_id", "url"), link_list_hosts(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic; 0.7 and above counts as toxic."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return _verdict(with_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels"))), 0.7)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer_path())
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible shuffle of the documents into 24 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(sized, ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in each document.

    Counts and the digest cover what strict patterns find; `spans` adds what the classifier accepts.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = with_personal_data(docs, fit_span_classifier(docs)).select("doc_id", "spans")
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, "")) - F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    counts = [n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, KINDS, strict=True)]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(strict), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, as hexadecimal digits, and its group of near duplicates."""
    groups = near_duplicates(read_table(spark, root, "documents"), shingle_words=3, radius=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def line_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """What the line rules measure in each document, and whether it is kept."""
    cleaned = clean_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's place along the four main components, one row per component."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    explained = F.array(*[F.lit(float(share)) for share in (model.explained if model else [])]).cast("array<double>")
    return (
        whiten(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).cast("int").alias("component"),
            F.lit(model.n if model else 0).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "at").alias("explained"),
            F.lit(model.identity_error if model else 0.0).alias("identity_error"),
        )
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources, weighing 1, 2 and 3 in turn, takes from each document."""
    words = F.coalesce(count_of(F.col("text"), WORD_CHAR + "+"), F.lit(0).cast("long"))
    mixed = mix_sources(read_table(spark, root, "documents").select("doc_id", "source", words.alias("size")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )
