"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage, and all but the last preserve the input schema.
``sf_dir`` is the directory containing ``documents.parquet``, ``labels.parquet`` and
``benchmark.parquet``. Every stage handles null and duplicate ids as described in
``tillstar.llm.corpus.deduplicate_by_key``, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tillstar.llm.corpus import deduplicate_by_key, workspace
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.line_dedup import remove_repeated_lines
from tillstar.llm.queries import classify, pack, table
from tillstar.llm.simhash import near_duplicate_groups
from tillstar.operators.staging import release, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as low quality or toxic, or that contain no words."""
    return _exclude_documents(
        docs, classify(docs, table(spark, sf_dir, "labels")).where("NOT kept")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line; drop documents that lose all lines."""
    passthrough_struct = struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", passthrough_struct)
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = (
        updated_columns.get(name, col("others")[name]).alias(name)
        for name in docs.columns
    )
    return deduped_df.where("n_removed = 0 OR n_removed < n_lines").select(*columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Texts with no words form one group."""
    return _exclude_documents(
        docs, near_duplicate_groups(docs).where("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with null text are kept."""
    contamination_df = find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, contamination_df.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Null text counts as empty."""
    return pack(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, keeping each output in shared scratch storage until the next is written."""
    docs = table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage_fn in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Remove the rejected documents with an anti join on ``doc_id``.

    Staging the ids gives Spark their size, so it can broadcast a small set of ids instead of
    shuffling the document text.
    """
    rejected_ids_df = stage(rejected_df.select("doc_id"), "rejected")
    deduped_df = deduplicate_by_key(docs)
    return deduped_df.join(
        rejected_ids_df, deduped_df["doc_id"] == rejected_ids_df["doc_id"], "left_anti"
    )
