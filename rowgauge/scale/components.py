"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import explode_rows
from rowgauge.scale.joins import skew_join
from rowgauge.scale.scratch import materialize, spill

# A checkpoint inherits its plan's size estimate, which multiplies with every join and eventually
# slows down query planning. Writing the table to storage resets the estimate.
_STEPS_PER_SPILL = 3

# Used to reduce the partition count as the graph shrinks with each step.
_EDGES_PER_TASK = 100_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) rows for the nodes in ``edges_df``, a two-column edge list.

    ``component`` is a representative node of the component. Nodes with only self-loops are excluded.
    Each step merges every node into the neighbour with the lowest hash, so the graph shrinks by a
    constant factor and a chain of n nodes takes about log n steps. To handle skew, neighbours are
    aggregated without collecting adjacency lists, and every join distributes the edges of
    high-degree nodes across tasks.
    """
    edges_df = materialize(edges_df.toDF("a", "b").filter(F.col("a") != F.col("b")))
    labels_df = edges_df.toDF("node", "component").limit(0)
    steps: list[tuple[DataFrame, int]] = []
    while num_edges := edges_df.count():
        num_partitions = num_edges // _EDGES_PER_TASK + 1
        mapping_df = materialize(
            _merge_into_neighbours(edges_df, seed=len(steps)).coalesce(num_partitions)
        )
        steps.append((mapping_df, num_partitions))
        edges_df = _checkpoint_step(
            _contract_edges(edges_df, mapping_df).coalesce(num_partitions), len(steps)
        )
    for reverse_step, (mapping_df, num_partitions) in enumerate(reversed(steps)):
        labels_df = (
            _checkpoint_step(
                _propagate_labels(mapping_df, labels_df).coalesce(num_partitions),
                reverse_step,
            )
            if reverse_step
            else mapping_df.select("node", "into")
        )
    return labels_df.toDF("node", "component")


def _checkpoint_step(df: DataFrame, step: int) -> DataFrame:
    return materialize(df) if step % _STEPS_PER_SPILL else spill(df)


def _merge_into_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    a, b, salt = F.col("a"), F.col("b"), F.lit(seed)
    min_hash_endpoint = F.when(F.xxhash64(salt, a) <= F.xxhash64(salt, b), a).otherwise(
        b
    )
    endpoints_df = edges_df.select(
        explode_rows([(a, min_hash_endpoint), (b, min_hash_endpoint)], "node", "into")
    )
    representative = F.min_by("into", F.xxhash64(salt, "into"))
    return endpoints_df.groupBy("node").agg(
        representative.alias("into"), F.count("*").alias("degree")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = skew_join(
            edges_df,
            mapping_df.toDF(endpoint, f"into_{endpoint}", "degree"),
            [endpoint],
            "inner",
            row_count="degree",
        )
        edges_df = edges_df.drop("degree")
    return (
        edges_df.filter(F.col("into_a") != F.col("into_b"))
        .select(
            F.least("into_a", "into_b").alias("a"),
            F.greatest("into_a", "into_b").alias("b"),
        )
        .distinct()
    )


def _propagate_labels(mapping_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Label each node in a contraction step with the component that later steps assigned to its representative."""
    joined_df = skew_join(mapping_df, labels_df.toDF("into", "component"), ["into"])
    return joined_df.select("node", F.coalesce("component", "into").alias("component"))
