"""Queries that run the operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from tillstar.llm.decontamination import find_contamination
from tillstar.llm.html_text import extract_main_text
from tillstar.llm.language_model import compute_ppm_scores, compute_unigram_scores
from tillstar.llm.line_dedup import remove_repeated_lines
from tillstar.llm.packing import pack_pieces
from tillstar.llm.quality_classifier import classify_quality
from tillstar.llm.quality_rules import apply_quality_rules
from tillstar.llm.simhash import near_duplicate_groups
from tillstar.llm.spans import total_length
from tillstar.llm.substring_dedup import remove_repeated_substrings
from tillstar.llm.tokens import tokenize_into_chunks

TOKENIZER_FILE = "word_bpe_49k.json"
# Punctuation that this tokenizer never merges with a preceding letter, even in special tokens.
WORD_END_CHARS = '.,:;!?"#$%&*()'


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, replacing token IDs with a checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_chunks(
        documents, tokenizer_file, word_by_word=True, word_ends=WORD_END_CHARS
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict low-quality and toxicity probabilities, using source as host and language as path."""
    defects = labels.selectExpr(
        "doc_id", "quality = 0 AS low_quality", "toxic = 1 AS toxic"
    )
    return classify_quality(documents, defects, host=col("source"), path=col("lang"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into as few training sequences as possible."""
    return pack(table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ``documents`` against quality thresholds learned per language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of each row in ``documents`` with the ``benchmark`` table."""
    overlap = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and return a summary per document."""
    return remove_repeated_substrings(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with language models trained on a hash-based 80% split."""
    documents = table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    unigram_scores = compute_unigram_scores(documents, ~held_out)
    scores = unigram_scores.join(compute_ppm_scores(documents, ~held_out), "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from ``documents`` that are within one edit of an earlier line."""
    return remove_repeated_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ``documents`` whose fingerprints are within Hamming distance 4."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all ``pages``."""
    length = F.length("text").cast("long").alias("n_chars")
    articles = extract_main_text(table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length, "n_blocks", "n_repeated_blocks"
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` using per-source priors and a classifier trained on ``labels``."""
    return classify(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
