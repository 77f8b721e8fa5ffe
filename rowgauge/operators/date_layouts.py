"""Infer the date format used by each source and normalize dates to ISO format.

On its own, "03/05/2024" could be March or May. A source uses one format consistently, though, so a single
"25/12/2024" resolves the ambiguity. Formats are therefore inferred per group and field from all values, not a sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.dates import ISO, USUAL_LAYOUTS, DateLayout
from rowgauge.functions.fields import Fields, unpivot_fields
from rowgauge.functions.text import strip_to_null
from rowgauge.scale.joins import skew_join
from rowgauge.scale.scratch import materialize


def infer_date_formats(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str],
    candidates: Sequence[DateLayout] = USUAL_LAYOUTS,
) -> DataFrame:
    """Return the ``layout`` that parses the most stripped values, including duplicates, per group and ``field``.

    Ties go to the earlier candidate. If the tied candidates parse any values, the result is ``ambiguous`` and should
    be confirmed with the data provider. ``dates`` counts non-blank values, and ``unreadable`` counts those that parse
    in neither the selected format nor ISO. Runs in one scan; each task shuffles one row of counts per group and field.
    """
    fields = Fields(df)
    unpivoted = df.select(
        *by, unpivot_fields({name: strip_to_null(fields.text(name)) for name in names})
    )
    parse_flags = {
        layout: f"_read_{index}"
        for index, layout in enumerate(dict.fromkeys([*candidates, ISO]))
    }
    flagged = unpivoted.withColumns(
        {
            flag: F.isnotnull(layout.read(F.col("value")))
            for layout, flag in parse_flags.items()
        }
    )

    def score_candidate(index: int, layout: DateLayout) -> Column:
        return F.struct(
            F.count_if(parse_flags[layout]).alias("read"),
            F.lit(-index).alias("preference"),
            F.lit(layout.name).alias("layout"),
            F.count_if(F.col(parse_flags[layout]) | F.col(parse_flags[ISO])).alias(
                "readable"
            ),
        )

    ranking = F.sort_array(
        F.array(*(score_candidate(*candidate) for candidate in enumerate(candidates))),
        asc=False,
    )
    best = F.get("_ranking", 0)
    second_best = F.get("_ranking", 1)
    return (
        flagged.groupBy(*by, "field")
        .agg(F.count("value").alias("dates"), ranking.alias("_ranking"))
        .select(
            *by,
            "field",
            best["layout"].alias("layout"),
            "dates",
            (F.col("dates") - best["readable"]).alias("unreadable"),
            (
                F.equal_null(best["read"], second_best["read"]) & (best["read"] > 0)
            ).alias("ambiguous"),
        )
    )


def with_iso_dates(df: DataFrame, layouts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert strings that parse in their group's date format to YYYY-MM-DD, leaving other values unchanged.

    ``layouts`` is a materialized table with one ``layout`` per group and ``field``, inferred or specified manually.
    Missing groups and fields default to ISO, and only non-ISO entries are joined to ``df``.
    """
    non_iso_layouts = layouts.filter(F.col("layout") != ISO.name)
    # Safe to collect: there are only 24 possible layouts, regardless of the number of groups.
    layouts_by_field = (
        non_iso_layouts.groupBy("field")
        .agg(F.sort_array(F.collect_set("layout")))
        .collect()
    )
    if not layouts_by_field:
        return df
    layout_map = F.map_from_entries(F.collect_list(F.struct("field", "layout"))).alias(
        "_layouts"
    )
    fields = Fields(df)

    def convert_to_iso(name: str, layout_names: list[str]) -> Column:
        text = fields[name]
        group_layout = F.col("_layouts")[name]
        return F.coalesce(
            *(
                F.when(group_layout == layout, DateLayout(layout).to_iso(text))
                for layout in layout_names
            ),
            text,
        )

    joined = skew_join(
        df, materialize(non_iso_layouts.groupBy(*by).agg(layout_map)), by
    )
    return joined.withColumns(
        {
            name: convert_to_iso(name, layout_names)
            for name, layout_names in layouts_by_field
        }
    ).drop("_layouts")
