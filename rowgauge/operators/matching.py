"""Fuzzy matching and entity resolution for duplicates the exact key misses: similar names and shared emails.

Rows are first aggregated to distinct names, so exact duplicates add no extra comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgauge.functions.dates import parse_date
from rowgauge.functions.fields import Fields
from rowgauge.functions.text import EMAIL_PATTERN, is_full_match, normalize_key, strip
from rowgauge.scale.components import connected_components
from rowgauge.scale.joins import skew_join
from rowgauge.scale.scratch import materialize
from rowgauge.scale.similarity import edit_distance_pairs, trigram_pairs


def find_near_duplicate_pairs(
    df: DataFrame, name_field: str, date_field: str, max_distance: int = 2
) -> DataFrame:
    """Return all pairs of normalized names with the same ``day`` and an edit distance of 1 to ``max_distance``."""
    name_counts = _entries(
        _select_name_and_day(df, name_field, date_field), F.count("*").alias("records")
    )
    return edit_distance_pairs(name_counts, "name", ["day"], max_distance).select(
        "a.day",
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        "distance",
        F.col("a.records").alias("records_a"),
        F.col("b.records").alias("records_b"),
    )


def cluster_near_duplicates(
    df: DataFrame,
    id_field: str,
    name_field: str,
    date_field: str,
    max_distance: int = 2,
) -> DataFrame:
    """Label each row with its cluster's lowest ID and size. All but the lowest-ID row are flagged ``is_duplicate``.

    Rows are linked if they have the same date and names within an edit distance of ``max_distance``.
    Clusters are the resulting connected components. A row missing its name or date is a singleton.
    """
    rows = _select_name_and_day(df, name_field, date_field, F.col(id_field).alias("id"))
    nodes = _entries(rows, F.min("id").alias("node"), F.count("*").alias("records"))
    edges = edit_distance_pairs(
        nodes.drop("records"), "name", ["day"], max_distance
    ).select("a.node", "b.node")
    clustered = _with_clusters(nodes, edges).filter(F.col("cluster_records") > 1)
    cluster_lookup = materialize(
        clustered.select("day", "name", "records", "cluster", "cluster_records")
    )
    # Exclude rows missing a name or date from the join: they can be numerous and never match.
    is_matchable = _has_name_and_day()
    joined = skew_join(
        rows.filter(is_matchable), cluster_lookup, ["day", "name"], row_count="records"
    )
    cluster_row_id = F.coalesce("cluster", "id")
    return joined.unionByName(
        rows.filter(~is_matchable), allowMissingColumns=True
    ).select(
        F.col("id").alias(id_field),
        cluster_row_id.alias("cluster_row_id"),
        F.coalesce("cluster_records", F.lit(1)).alias("cluster_records"),
        (cluster_row_id != F.col("id")).alias("is_duplicate"),
    )


def cluster_entities(
    df: DataFrame, name_field: str, email_field: str, max_partners: int = 20
) -> DataFrame:
    """Resolve each normalized name to an entity: the connected component of names linked by shared emails.

    An email used by more than ``max_partners`` names is treated as a placeholder, as is a name used with
    more than that many emails. Placeholders do not identify an entity, so they create no edges.
    """
    fields = Fields(df)
    email = strip(fields.text(email_field))
    pair_counts = materialize(
        df.groupBy(
            normalize_key(fields.text(name_field)).alias("node"),
            F.when(is_full_match(email, EMAIL_PATTERN), F.lower(email)).alias("email"),
        ).agg(F.count("*").alias("records"))
    ).filter(F.col("node") != "")
    pairs = valid_pairs = pair_counts.filter(F.isnotnull("email")).select(
        "node", "email"
    )
    for join_key in ("email", "node"):
        placeholders = materialize(
            pairs.groupBy(join_key).count().filter(F.col("count") > max_partners)
        )
        valid_pairs = skew_join(
            valid_pairs, placeholders, [join_key], "left_anti", row_count="count"
        )
    # Link each name to the minimum name for its email, which connects them without generating every pair.
    edges = valid_pairs.select("node", F.min("node").over(Window.partitionBy("email")))
    nodes = materialize(
        pair_counts.groupBy("node").agg(F.sum("records").alias("records"))
    )
    return _with_clusters(nodes, edges).select(
        F.col("node").alias("name"),
        F.col("cluster").alias("entity_key"),
        F.col("cluster_nodes").alias("entity_names"),
        F.col("cluster_records").alias("entity_records"),
    )


def find_similar_names(
    df: DataFrame, name_field: str, threshold: float = 0.75
) -> DataFrame:
    """Return all pairs of normalized names with a trigram Jaccard ``similarity`` of at least ``threshold``."""
    names = df.select(normalize_key(Fields(df).text(name_field)))
    return trigram_pairs(names, threshold).toDF("name_a", "name_b", "similarity")


def _select_name_and_day(
    df: DataFrame, name_field: str, date_field: str, *extra_cols: Column
) -> DataFrame:
    fields = Fields(df)
    parsed_date = (
        parse_date(strip(fields[date_field]))
        if fields.is_text(date_field)
        else fields.day(date_field)
    )
    return df.select(
        parsed_date.alias("day"),
        normalize_key(fields.text(name_field)).alias("name"),
        *extra_cols,
    )


def _has_name_and_day() -> Column:
    return F.isnotnull("day") & (F.col("name") != "")


def _entries(df: DataFrame, *aggregates: Column) -> DataFrame:
    return materialize(df.groupBy("day", "name").agg(*aggregates)).filter(
        _has_name_and_day()
    )


def _with_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``cluster`` (the component's minimum node) and cluster totals to each (``node``, ``records``) row."""
    labelled = materialize(nodes.join(connected_components(edges), "node", "left"))
    connected = labelled.filter(F.isnotnull("component"))
    totals = connected.groupBy("component").agg(
        F.min("node").alias("cluster"),
        F.count("*").alias("cluster_nodes"),
        F.sum("records").alias("cluster_records"),
    )
    singletons = labelled.filter(F.isnull("component")).withColumns(
        {
            "cluster": F.col("node"),
            "cluster_nodes": F.lit(1),
            "cluster_records": F.col("records"),
        }
    )
    clustered = skew_join(
        connected,
        materialize(totals),
        ["component"],
        "inner",
        row_count="cluster_nodes",
    )
    return clustered.unionByName(singletons).drop("component")
