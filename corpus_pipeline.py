"""Corpus pipeline: language filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of name. Text is never truncated,
null text is treated as empty, and empty input produces empty output. Duplicate rows are treated
identically, except that exact deduplication keeps only one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from reelrank.llm import exact, jaccard, language, mixing, queries
from reelrank.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or a language score below ``MIN_LANGUAGE_SCORE``.

    The language model is fitted on documents with a ``lang`` label. If there are no labels,
    scoring is skipped and all documents that contain letters are kept.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(language.has_letter("text"))
    scored = language.identify_language(
        docs.select("text", struct("*").alias("doc")), model
    )
    return scored.filter(col("score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest ``doc_id`` (nulls sort lowest)."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each cluster.

    Documents are linked when the Jaccard similarity of their 5-word shingles is at least 0.8.
    Rows with no id or no words are not clustered and are always kept.
    """
    return jaccard.drop_near_duplicates(docs, n=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample sources to weights that cycle through 1, 2, 3 (null source last)."""
    return mixing.mix(docs, mixing.compute_source_targets(docs, queries.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, with checksums of the ids and of the decoded bytes."""
    encoded = queries.default_tokenizer(spark).round_trip(
        docs.select("doc_id", "source", "text")
    )
    return encoded.select("doc_id", *queries.token_digests(), "source", "ids")


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materializing each stage to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
