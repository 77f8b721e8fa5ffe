"""Queries for detecting and resolving exact and near-duplicate deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowgauge.operators import duplicates, matching, review
from rowgauge.operators.cleaning import normalize_text_fields
from rowgauge.queries.data import ALIASES, read_deals, read_rules, read_table


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deals that share a company and sourcing date with another deal, for side-by-side review."""
    return duplicates.find_duplicate_rows(
        read_deals(spark, data_dir), read_rules(spark, data_dir)
    )


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the row ID of each deal's first occurrence and flag later duplicates without dropping them."""
    rules = read_rules(spark, data_dir)
    key_columns = rules.duplicate_key.fields
    flagged_df = duplicates.flag_duplicates(
        read_deals(spark, data_dir).select("row_id", "deal_id", *key_columns), rules
    )
    return flagged_df.drop(*key_columns).withColumnRenamed(
        "first_position", "first_row_id"
    )


def deduplicate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record for each company and sourcing date, without any other cleaning."""
    return duplicates.deduplicate(
        read_deals(spark, data_dir), read_rules(spark, data_dir)
    )


def deal_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-unique deal IDs, distinguishing repeated records from IDs reused for different deals."""
    collisions_df = duplicates.find_id_collisions(
        read_deals(spark, data_dir), read_rules(spark, data_dir), "deal_id"
    )
    return collisions_df.toDF(
        "deal_id", "records", "distinct_deals", "kind", "first_row_id", "last_row_id"
    )


def duplicate_field_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each field, count duplicate groups with conflicting values and those losing data to deduplication."""
    rules = read_rules(spark, data_dir, ALIASES)
    return duplicates.count_field_losses(
        normalize_text_fields(read_deals(spark, data_dir), rules), rules
    )


def merge_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicates into one record per deal, filling nulls in the first occurrence from later ones."""
    rules = read_rules(spark, data_dir, ALIASES)
    return duplicates.merge_duplicates(
        normalize_text_fields(read_deals(spark, data_dir), rules), rules
    )


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of company names with the same sourcing date and an edit distance of 1 or 2."""
    pairs_df = matching.find_near_duplicate_pairs(
        read_deals(spark, data_dir), "company_name", "date_sourced"
    )
    return pairs_df.withColumnsRenamed(
        {"day": "sourced_on", "name_a": "company_a", "name_b": "company_b"}
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-day deals by transitive fuzzy name matches, flagging all but the first in each cluster."""
    return matching.cluster_near_duplicates(
        read_deals(spark, data_dir), "row_id", "company_name", "date_sourced"
    )


def company_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company names linked directly or transitively by shared contact emails."""
    entities_df = matching.cluster_entities(
        read_deals(spark, data_dir), "company_name", "contact_email"
    )
    return entities_df.withColumnRenamed("name", "company_key")


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar company names across the whole table, regardless of date."""
    pairs_df = matching.find_similar_names(read_deals(spark, data_dir), "company_name")
    return pairs_df.toDF("company_a", "company_b", "similarity")


def conflicting_pair_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate pairs that reviewers labeled as both a match and a non-match, for final resolution."""
    return review.conflicting_verdicts(read_table(spark, data_dir, "reviewed_pairs"))
