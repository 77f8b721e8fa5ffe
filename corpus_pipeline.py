"""From raw documents to a training mix: quality filter, boilerplate, near duplicates, benchmark leaks, mixing.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgauge.llm.decontamination import decontaminate
from rowgauge.llm.documents import pack_rows, unpack_rows
from rowgauge.llm.line_dedup import remove_boilerplate_lines
from rowgauge.llm.queries import train_quality_classifier, plan_weighted_mix
from rowgauge.llm.simhash import drop_near_duplicates
from rowgauge.queries.data import read_table
from rowgauge.scale.scratch import spill
from rowgauge.session import get_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the positive labels.

    Null and blank texts are dropped, and long texts are scored without truncation. The 0.5 threshold is inclusive,
    and duplicate rows get the same result. With fewer than two positive labels, every text containing words is kept.
    Extra columns are preserved regardless of name. Empty input returns an empty DataFrame.
    """
    return train_quality_classifier(docs, read_table(spark, sf_dir, "labels")).accepted(
        docs
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources and update ``n_chars``.

    The first document containing such a line keeps it, so an article copied to many sites is not lost
    entirely. A document is dropped only if this stage removed all of its words.

    Null and empty texts are unchanged, and long texts are scanned in full. Null sources count as one source, and
    null IDs sort last. All rows sharing the first ID keep the line, and duplicate rows are not deduplicated. Extra
    columns are preserved regardless of name. Empty input returns an empty DataFrame.
    """
    packed_df = pack_rows(docs, "doc_id", "source", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    cleaned_df = remove_boilerplate_lines(packed_df, min_sites=5, keep_first=True)
    text = F.col("text")
    is_unchanged = F.col("n_removed") == 0
    length = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length(text))
    length_update = {"n_chars": length} if "n_chars" in docs.columns else {}
    return unpack_rows(
        cleaned_df.filter(is_unchanged | text.rlike(r"\S")), text=text, **length_update
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linking SimHashes within a Hamming distance of 2.

    Null and blank texts form one cluster, and long texts are hashed in full. Null IDs sort last, ties on ID are
    broken by row content, and identical rows are deduplicated. Extra columns are preserved regardless of name.
    Empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and long texts are scanned in full. A text containing exactly 80% of an item is
    dropped. Matching uses only the text, so duplicate rows get the same result. Extra columns are preserved
    regardless of name. An empty benchmark removes nothing. Empty input returns an empty DataFrame.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document occurrence, with its ``epoch`` and position (``word_offset``).

    Null and blank texts are never sampled, and long texts are never truncated. Null is treated as a separate source,
    duplicate rows count individually, and ties on finish time are broken by ID. Extra columns are preserved unless
    they are named ``epoch`` or ``word_offset``. Empty input returns an empty DataFrame.
    """
    return plan_weighted_mix(docs).documents(in_order=False)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).orderBy("word_offset").write.parquet(
        arguments.output_dir
    )
