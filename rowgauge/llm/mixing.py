"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents that restarts when exhausted. A document's virtual finish time
is its source's cumulative word count up to and including it, divided by the source's target. Sorting by
finish time interleaves the sources so that every contiguous range of the mix has the target proportions.

Uses only built-in Spark functions. Both running totals are computed over range partitions of narrow rows, so no
source has to fit in a single task, and the text is shuffled only when the mix is written out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import column
from rowgauge.llm.documents import (
    KEY_COLUMNS,
    select_with_key,
    pack_rows,
    unpack_rows,
    word_count,
)
from rowgauge.scale.joins import skew_join
from rowgauge.scale.ordering import deduplicate_by_key, with_running_total
from rowgauge.scale.scratch import spill

_ROW_KEY_COLUMNS = [*KEY_COLUMNS, "key_rest"]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing the sources of ``docs``.

    ``targets`` holds each source's ``weight``, ``source_size`` and ``target``. ``queues`` has one narrow row per
    input row. ``schedule`` has one row per sampled copy of a document, with its ``finish`` time and ``word_offset``.
    """

    docs: DataFrame
    targets: DataFrame
    queues: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and the words and ``copies`` sampled."""
        join_keys = [*_ROW_KEY_COLUMNS, "queued_at"]
        usage_counts = self.schedule.groupBy(*join_keys).agg(F.count("*").alias("uses"))
        copies = F.zeroifnull("uses")
        sampled_words = (copies * F.col("size")).alias("taken")
        rows = self.queues.join(usage_counts, join_keys, "left")
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            copies.alias("copies"),
        )

    def documents(self, *, in_order: bool = True) -> DataFrame:
        """Return the mixed corpus: one full row per sampled copy, with its 0-based ``epoch`` and ``word_offset``.

        Both replace any input columns with the same names. The offset defines the order of the mix. If the consumer
        sorts by it anyway, set ``in_order=False`` to shuffle the text once instead of twice.
        """
        unique_rows = deduplicate_by_key(
            pack_rows(self.docs, _hash_other_columns(self.docs)),
            _ROW_KEY_COLUMNS,
            KEY_COLUMNS,
            self.queues,
        )
        sampled = unique_rows.join(
            self.schedule.select(*_ROW_KEY_COLUMNS, "epoch", "word_offset"),
            _ROW_KEY_COLUMNS,
        )
        mixed = unpack_rows(
            sampled, epoch=F.col("epoch"), word_offset=F.col("word_offset")
        )
        return mixed.orderBy("word_offset") if in_order else mixed


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the word count of ``docs``, split by the ``weight`` of each ``source``.

    Each target is capped at ``max_epochs`` times its source's size; the excess is redistributed by weight.
    Documents are never split, so each source deviates from its target by less than its largest document.

    Null is treated as a separate source. Sources without a positive weight are excluded, and a source with several
    weights uses the highest. Texts that are null or have no words are never sampled, and long texts are not truncated.
    Duplicate rows and null ids are treated as ordinary documents, and ties in finish time are broken by ``doc_id``.
    The plan depends only on the rows and ``seed``, not on partitioning. Empty input gives empty output.
    """
    doc_sizes = spill(
        select_with_key(
            docs,
            _hash_other_columns(docs),
            "doc_id",
            "source",
            word_count("text").alias("size"),
        )
    )
    targets, budget = _compute_source_targets(
        doc_sizes, weights, budget_share, max_epochs
    )

    shuffled = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), *KEY_COLUMNS))
    queued = with_running_total(
        shuffled, ["source"], ["draw", *_ROW_KEY_COLUMNS], F.col("size")
    )
    queued = queued.select(*doc_sizes.columns, F.col("total_before").alias("queued_at"))
    queues = spill(
        skew_join(queued, targets.drop("weight"), ["source"], row_count="documents")
    )

    size = F.col("size")
    target = F.col("target")
    source_size = F.col("source_size")
    source_offset = F.col("epoch") * source_size + F.col("queued_at")
    epochs = F.explode(
        F.sequence(F.lit(0), F.floor(target / source_size).cast("int"))
    ).alias("epoch")
    candidates = (
        queues.filter(size > 0).select("*", epochs).filter(source_offset < target)
    )
    finish_times = candidates.select(
        *_ROW_KEY_COLUMNS,
        "queued_at",
        "epoch",
        "size",
        ((source_offset + size) / target).alias("finish"),
    )
    interleaved = with_running_total(
        finish_times, [], ["finish", *_ROW_KEY_COLUMNS, "epoch", "queued_at"], size
    )
    schedule = interleaved.select(
        *finish_times.columns, F.col("total_before").alias("word_offset")
    )
    return MixPlan(
        docs,
        targets,
        queues,
        schedule.filter(F.col("word_offset") + size / 2 <= budget),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` by cycling through ``pattern``, with sources in code point order, null last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = with_running_total(sources, [], ["unnamed", "source"], F.lit(1))
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        (F.col("total_before") % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _hash_other_columns(docs: DataFrame) -> Column:
    """Hash all columns except ``text`` to distinguish rows with the same id and text."""
    other_columns = [column(name) for name in docs.columns if name.lower() != "text"]
    return F.xxhash64(F.to_json(F.struct(*other_columns))).alias("key_rest")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return the per-source targets and the total word budget."""
    source_weights = weights.select(
        "source", F.nanvl(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    )
    sizes_and_weights = doc_sizes.select("source", "size").unionByName(
        source_weights, allowMissingColumns=True
    )
    source_stats = sizes_and_weights.groupBy("source").agg(
        F.greatest(F.max("weight"), F.lit(0.0)).alias("weight"),
        F.count("size").alias("documents"),
        F.sum("size").alias("source_size"),
    )
    sources = spill(source_stats.filter(F.col("documents") > 0))
    weight = F.col("weight")
    max_words = F.col("source_size") * max_epochs

    # Water-filling: each iteration raises the words per unit of weight to redistribute the excess of capped sources.
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        # Cast to decimal so that the sum does not depend on row order.
        uncapped_weight = F.when(~is_capped, weight).cast("decimal(38, 18)")
        sums = (
            F.zeroifnull(F.sum(value))
            for value in ("source_size", F.when(is_capped, max_words), uncapped_weight)
        )
        total_words, capped_words, remaining_weight = sources.agg(*sums).first()
        budget = budget_share * total_words
        if (
            not remaining_weight
            or (
                next_words_per_weight := (budget - capped_words)
                / float(remaining_weight)
            )
            <= words_per_weight
        ):
            return (
                sources.withColumn(
                    "target", F.least(weight * words_per_weight, max_words)
                ),
                budget,
            )
        words_per_weight = next_words_per_weight
