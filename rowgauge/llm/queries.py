"""Queries that run the corpus operators on a directory of Parquet tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgauge.llm.chat_formatting import (
    format_conversations,
    compute_verification_digests,
)
from rowgauge.llm.decontamination import mark_contaminated
from rowgauge.llm.hard_negatives import mine_hard_negatives
from rowgauge.llm.html_extraction import extract_main_text
from rowgauge.llm.line_dedup import remove_boilerplate_lines
from rowgauge.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from rowgauge.llm.neighbours import build_index
from rowgauge.llm.pseudonyms import pseudonymize
from rowgauge.llm.quality import QualityModel, fit_quality_model
from rowgauge.llm.simhash import find_near_duplicate_groups
from rowgauge.llm.spelling_variants import group_spelling_variants, extract_words
from rowgauge.llm.substring_dedup import remove_repeated_substrings
from rowgauge.llm.token_files import write_token_files
from rowgauge.queries.data import read_table
from rowgauge.scale.scratch import new_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)

# Spark config entry for the pseudonymization key; Spark redacts its value in logs. The demo key is not secure.
PSEUDONYM_KEY_CONF = "spark.rowgauge.pseudonym.secret"
_DEMO_KEY = "a public key for trials"


def is_held_out() -> Column:
    """Return whether a document is in the third of the corpus held out for evaluating the classifier."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier whose positive examples are the documents labelled good and not held out."""
    positive_labels = labels.filter((F.col("quality") == 1) & ~is_held_out())
    return fit_quality_model(
        docs.select("doc_id", "text").join(positive_labels, "doc_id", "left_semi"), docs
    )


def plan_weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix uses from each document, with its source's size and target."""
    return plan_weighted_mix(read_table(spark, data_dir, "documents")).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good, using positive-unlabelled learning."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).classify(docs)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the index for the ten nearest neighbours of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return per-document counts and a digest of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles, and list those items."""
    marked_df = mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked_df.select("doc_id", "contaminated", "containment", "item_ids")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text pseudonymized with the key in :data:`PSEUDONYM_KEY_CONF`, along with its PII spans."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, _DEMO_KEY).encode()
    pseudonymized_df = pseudonymize(read_table(spark, data_dir, "documents"), key)
    return pseudonymized_df.select(
        "doc_id", "text", F.size("pii").cast("long").alias("n_replaced"), "pii"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its group, linked by Hamming distance of at most 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned_df = remove_boilerplate_lines(
        read_table(spark, data_dir, "documents"), min_sites=5
    )
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation with the built-in chat template and return digests of its turns and loss mask."""
    return compute_verification_digests(
        format_conversations(read_table(spark, data_dir, "conversations"))
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ten lower-scoring negatives from other labels for each top-five positive of every hundredth vector."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the much more frequent word it likely misspells, if any."""
    return group_spelling_variants(
        extract_words(read_table(spark, data_dir, "documents"), min_length=6)
    )


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all texts as token ids, and read each document's position, length and checksum back from the files.

    Loads the tokenizer ``byte_bpe_50k.json`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    docs = read_table(spark, data_dir, "documents")
    return write_token_files(
        docs, new_scratch_dir(spark, "token-ids"), tokenizer_path, end_id=0
    ).checksums()
