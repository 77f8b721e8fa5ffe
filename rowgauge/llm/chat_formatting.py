"""Format conversations for training with any chat template and locate each turn's span in the output.

The template is treated as a black-box function from turns to text. It is applied to successive prefixes of the
conversation, and a turn's span is the text it appends to the previous output. If an output does not start with
the previous one, the template rewrites history, for example by dropping the reasoning from earlier replies.

The cost is quadratic in conversation length, but the prefix diffs are independent. For a long conversation they are
therefore split into chunks ("stints") and distributed across tasks. The final text is always rendered from all turns.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowgauge.llm import chat_template
from rowgauge.llm.chat_template import Turn
from rowgauge.llm.documents import text_or_empty
from rowgauge.scale.joins import skew_join, get_shuffle_partitions
from rowgauge.scale.scratch import spill

Template = Callable[[Sequence[Turn]], str]

# Two probe strings that differ in their first and last characters and that templates are unlikely to alter.
_PROBE_TEXTS = ("0", "1")
# A Unicode private-use character. If the template passes it through unchanged, a single probe is enough.
_SENTINEL_CHAR = "\ue000"
# Approximate fixed overhead of rendering a turn, expressed in characters.
_TURN_CHARS = 500

_OFFSET_FIELDS = [
    (name, pa.int32()) for name in ("start", "text_start", "text_end", "end")
]
_SPAN_TYPE = pa.struct([("role", pa.string()), *_OFFSET_FIELDS, ("loss", pa.bool_())])
_FORMATTED_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("first_rewrite", pa.int32()),
    ]
)
_DIGESTS_TYPE = pa.struct(
    [
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


class _PrefixDiff(NamedTuple):
    """Result of comparing a rendered prefix with the previous one, as offsets into the final text.

    ``end`` is None if the final text does not start with this prefix. The text offsets are None for a dropped turn.
    """

    place: int
    text_start: int | None
    text_end: int | None
    end: int | None
    rewrites: int


def format_conversations(
    df: DataFrame,
    template: Template = chat_template.render,
    *,
    loss_roles: Collection[str] = ("assistant",),
    stint_chars: int = 2**27,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation, in ``turn`` order.

    Returns ``conv_id``, the rendered ``text``, its ``spans`` and ``first_rewrite``. Each span holds a turn's role, its
    offsets with and without the template's control tokens (in code points, end exclusive), and whether its text is in
    the ``loss`` mask. ``first_rewrite`` is the zero-based index of the first turn that caused the template to change
    earlier output, or null. The spans are valid for the final text in either case.

    A conversation whose prefixes total more than ``stint_chars`` characters is diffed across several tasks, with the
    same result. Each conversation is still rendered as a single value, so it must stay under the 2 GB limit.

    Null roles and texts are treated as empty strings. A null ``turn`` sorts last, ties are broken by role and text,
    and duplicate rows are kept as repeated turns. Rows with a null id form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    message_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    turns = df.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *message_cols
    )
    num_turns = F.count("*")
    total_chars = F.sum(F.octet_length("text") + _TURN_CHARS)
    num_tasks = get_shuffle_partitions(df.sparkSession)
    num_chunks = F.least(
        F.ceil(total_chars / 2 * num_turns / stint_chars), num_turns, F.lit(num_tasks)
    ).alias("stints")
    long_ids = spill(
        turns.groupBy("conv_id")
        .agg(num_turns.alias("count"), num_chunks)
        .where(F.col("stints") > 1)
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*turns.columns[1:]))).alias(
        "turns"
    )

    def format_batch(conversations: pa.Array) -> pa.Array:
        return pa.array(
            (
                locate_turns(conv, template, loss_roles)
                for conv in _as_turns(conversations)
            ),
            _FORMATTED_TYPE,
        )

    def diff_batch(
        conversations: pa.Array, chunk_indices: pa.Array, chunk_counts: pa.Array
    ) -> pa.Array:
        chunks = zip(
            _as_turns(conversations),
            chunk_indices.to_pylist(),
            chunk_counts.to_pylist(),
        )
        chunk_diffs = (
            _diff_prefixes(
                conv, _chunk_turn_range(len(conv), *chunk), template, template(conv)
            )
            for conv, *chunk in chunks
        )
        return pa.array(
            (list(map(list, diffs)) for diffs in chunk_diffs),
            pa.list_(pa.list_(pa.int32())),
        )

    def assemble_batch(conversations: pa.Array, diff_lists: pa.Array) -> pa.Array:
        pairs = zip(
            _as_turns(conversations),
            (map(_PrefixDiff._make, diff_list.as_py()) for diff_list in diff_lists),
        )
        return pa.array(
            (
                _assemble_spans(conv, template(conv), diffs, loss_roles)
                for conv, diffs in pairs
            ),
            _FORMATTED_TYPE,
        )

    def apply_formatter(
        conversations: DataFrame, formatter: Callable[..., pa.Array], *input_cols: str
    ) -> DataFrame:
        result = F.arrow_udf(formatter, from_arrow_type(_FORMATTED_TYPE))(
            *input_cols
        ).alias("result")
        return conversations.select("conv_id", result).select("conv_id", "result.*")

    short_df = (
        skew_join(turns, long_ids, ["conv_id"], "left_anti", row_count="count")
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    if long_ids.isEmpty():
        return apply_formatter(short_df, format_batch, "turns")
    long_df = spill(
        skew_join(turns, long_ids, ["conv_id"], "inner", row_count="count")
        .groupBy("conv_id", "stints")
        .agg(sorted_turns)
    )
    chunks_df = long_df.withColumn(
        "stint", F.explode(F.sequence(F.lit(0), F.col("stints").cast("int") - 1))
    )
    diff_col = F.explode(
        F.arrow_udf(diff_batch, "array<array<int>>")("turns", "stint", "stints")
    ).alias("finding")
    diffs_df = chunks_df.repartition(num_tasks, "conv_id", "stint").select(
        "conv_id", diff_col
    )
    grouped_diffs = spill(
        diffs_df.groupBy("conv_id").agg(
            F.sort_array(F.collect_list("finding")).alias("findings")
        )
    )
    long_with_diffs = skew_join(
        long_df, grouped_diffs, ["conv_id"], "inner", skewed=False
    )
    return apply_formatter(short_df, format_batch, "turns").union(
        apply_formatter(long_with_diffs, assemble_batch, "turns", "findings")
    )


def locate_turns(
    turns: Sequence[Turn],
    template: Template,
    loss_roles: Collection[str] = ("assistant",),
) -> dict:
    """Return ``text``, ``spans`` and ``first_rewrite`` for one conversation. See :func:`format_conversations`."""
    text = template(turns)
    return _assemble_spans(
        turns,
        text,
        _diff_prefixes(turns, range(len(turns)), template, text),
        loss_roles,
    )


def compute_verification_digests(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation digests for verifying the built-in template's output against the source.

    ``turns_sha256`` hashes the role and text of each turn parsed from the output, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` are the length and hash of the unescaped text in the loss mask.
    """

    def digest_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compute_digests(text.as_py(), spans.as_py())
                for text, spans in zip(texts, span_lists)
            ),
            _DIGESTS_TYPE,
        )

    digests = formatted.withColumn(
        "read",
        F.arrow_udf(digest_batch, from_arrow_type(_DIGESTS_TYPE))("text", "spans"),
    )
    return digests.select(
        F.col("conv_id").cast("long"),
        "read.*",
        F.isnotnull("first_rewrite").alias("rewrites_history"),
    )


def _as_turns(conversations: pa.Array) -> Iterator[list[Turn]]:
    for conv in conversations:
        yield list(
            map(Turn, *(conv.values.field(name).to_pylist() for name in Turn._fields))
        )


def _chunk_turn_range(num_turns: int, chunk_index: int, num_chunks: int) -> range:
    """Return the turn indices for one chunk. Later prefixes are longer, so later chunks get fewer turns."""
    return range(
        *(
            round(num_turns * (bound / num_chunks) ** 0.5)
            for bound in (chunk_index, chunk_index + 1)
        )
    )


def _diff_prefixes(
    turns: Sequence[Turn], indices: range, template: Template, final_text: str
) -> Iterator[_PrefixDiff]:
    output = template(turns[: indices.start]) if indices.start else ""
    for i in indices:
        previous = output
        output = template(turns[: i + 1]) if i + 1 < len(turns) else final_text
        # If later turns rewrite this prefix, its offsets are invalid, so probe the turn in the final text instead.
        is_stable = final_text.startswith(output)
        start, end = _find_text_span(
            *((turns[: i + 1], output) if is_stable else (turns, final_text)),
            i,
            template,
        )
        yield _PrefixDiff(
            i,
            start,
            end,
            len(output) if is_stable else None,
            int(not output.startswith(previous)),
        )


def _assemble_spans(
    turns: Sequence[Turn],
    text: str,
    diffs: Iterable[_PrefixDiff],
    loss_roles: Collection[str],
) -> dict:
    """Build contiguous spans from prefix diffs. After a rewrite, closing tokens fall into the next turn's span."""
    spans, prev_end, first_rewrite = [], 0, None
    for (role, _), diff in zip(turns, diffs, strict=True):
        text_start, text_end = (
            (prev_end, prev_end)
            if diff.text_start is None
            else (diff.text_start, diff.text_end)
        )
        end = text_end if diff.end is None else diff.end
        spans.append(
            (
                role,
                min(prev_end, text_start),
                text_start,
                text_end,
                end,
                role in loss_roles,
            )
        )
        prev_end = end
        if diff.rewrites and first_rewrite is None:
            first_rewrite = diff.place
    return {"text": text, "spans": spans, "first_rewrite": first_rewrite}


def _find_text_span(
    turns: Sequence[Turn], output: str, index: int, template: Template
) -> tuple[int | None, int | None]:
    """Locate a turn's text in the rendered ``output`` by substituting probe text and finding the range that changes."""

    def render_probe(text: str) -> str:
        return template(
            [*turns[:index], Turn(turns[index].role, text), *turns[index + 1 :]]
        )

    prefix, sentinel, suffix = render_probe(_SENTINEL_CHAR).partition(_SENTINEL_CHAR)
    if (
        sentinel
        and _SENTINEL_CHAR not in suffix
        and output.startswith(prefix)
        and output.endswith(suffix, len(prefix))
    ):
        return len(prefix), len(output) - len(suffix)
    probe_a, probe_b = map(render_probe, _PROBE_TEXTS)
    if probe_a == probe_b:
        return None, None
    start = min(
        _common_prefix_length(probe_a, probe_b), _common_prefix_length(probe_a, output)
    )
    suffix_len = min(
        _common_prefix_length(probe_a[::-1], probe_b[::-1]),
        _common_prefix_length(probe_a[::-1], output[::-1]),
    )
    return start, max(len(output) - suffix_len, start)


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(1, len(left) + 1),
        True,
        key=lambda length: not right.startswith(left[:length]),
    )


def _compute_digests(text: str, spans: list[dict]) -> tuple:
    turns = chat_template.parse(text)
    turns_text = "".join(f"{role}\n{content}\n" for role, content in turns)
    loss_segments = (
        text[span["text_start"] : span["text_end"]] for span in spans if span["loss"]
    )
    loss_text = "".join(map(chat_template.unescape, loss_segments))
    turns_digest, loss_digest = (
        hashlib.sha256(value.encode()).hexdigest() for value in (turns_text, loss_text)
    )
    return len(turns), turns_digest, len(loss_text), loss_digest, len(text)
