"""Corpus queries over a directory of tables. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from reelrank.llm import (
    bpe,
    chat,
    exact,
    extraction,
    jaccard,
    language,
    mixing,
    repeats,
    urls,
)
from reelrank.llm.columns import null_to_empty

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(spark: SparkSession, vocab_dir: str | None = None) -> bpe.ByteBpe:
    """Load the multilingual byte-level BPE from ``vocab_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe.ByteBpe(spark, bpe.read_ranks(path))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with loss mask spans for training."""
    return chat.render_perspectives(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``), cycling source weights 1, 2, 3.

    The word budget equals the corpus size, and upsampling is capped at 3x per source.
    """
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_copies(docs, mixing.compute_source_targets(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing 50-byte substrings seen in earlier documents."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them ``held_out`` from training."""
    bucket = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", bucket.eqNullSafe(2)
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return default_tokenizer(spark).round_trip(docs).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for a round trip's token count and checksums of its ids and decoded bytes."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 3-word shingle Jaccard similarity >= 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.similarity_components(docs, n=3, threshold=0.9)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    duplicates = exact.find_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.drop("locator").withColumnRenamed("digest", "text_sha256")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    text = extraction.extract_main_text("html", extraction.starter_extractor()).alias(
        "text"
    )
    articles = read_table(spark, data_dir, "pages").select("page_id", "url", text)
    return articles.withColumn("n_chars", length("text").cast("long"))


def url_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule, if any."""
    model = urls.fit_url_model(urls.generate_seed_examples(spark))
    classified = urls.classify_urls(
        read_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )
