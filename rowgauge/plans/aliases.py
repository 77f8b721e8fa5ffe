"""Maintain the alias table by adopting suggested aliases and refreshing the saved results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, unpivot_fields, column
from rowgauge.functions.text import normalize_key
from rowgauge.operators.categories import suggest_aliases
from rowgauge.operators.reports import compare_scorecards, extract_scorecard
from rowgauge.plans import audit
from rowgauge.rules import RuleSet, TableLookup
from rowgauge.scale.joins import skew_join, sparse_skew_join
from rowgauge.scale.scratch import materialize
from rowgauge.sources.output import CSV, OutputFolder

ALIAS_COLUMNS = ("field_name", "dirty", "clean")


def run_alias_adoption(
    df: DataFrame, rules: RuleSet, output: OutputFolder
) -> DataFrame:
    """Adopt all suggested aliases for ``df``, rerun cleaning, and return the saved values that changed.

    Saved results from other input or rules are recomputed first, so the diff reflects only the new aliases.
    A single commit then publishes the updated ``value_aliases``, the new aliases as ``adopted_aliases``, the cleaned
    table with its audit log and profile, the returned ``alias_changes``, and the before and after scores as
    ``alias_impact``. To use the new aliases in later runs, pass them the published ``value_aliases``.
    """
    tag = audit.run_tag(df, rules)
    if any(
        output.tag(table) != tag for table in ("cleaned", f"report_{audit.CLEANED}")
    ):
        audit.run_remediation(df, rules, output, tag, reprofile=True)
    before = output.read("cleaned")
    scores_before = audit.saved_scorecard(output, audit.CLEANED)

    suggestions = suggest_aliases(df, rules).dropna(subset="suggestion")
    new_aliases = materialize(suggestions.select("field", "spelling", "suggestion"))
    unchanged_aliases = (
        rules.aliases.table(output.spark)
        .toDF(*new_aliases.columns)
        .join(new_aliases, ["field", "spelling"], "left_anti")
    )
    aliases = materialize(unchanged_aliases.union(new_aliases).toDF(*ALIAS_COLUMNS))
    updated_rules = replace(rules, aliases=TableLookup(aliases))

    with output.commit(tag.replace(rules.digest(), updated_rules.digest())) as commit:
        commit.replace("value_aliases", aliases)
        commit.replace("adopted_aliases", new_aliases.toDF(*ALIAS_COLUMNS))
        after = audit.write_remediation(commit, df, updated_rules)
        changes_future = commit.replace(
            "alias_changes", _find_changed_cells(df, rules, new_aliases, before, after)
        )
        scores_after = extract_scorecard(
            audit.write_profile(commit, after, updated_rules, audit.CLEANED).result()
        )
        commit.replace(
            "alias_impact", compare_scorecards(scores_before, scores_after), CSV
        )
    return changes_future.result()


def _find_changed_cells(
    df: DataFrame,
    rules: RuleSet,
    new_aliases: DataFrame,
    before: DataFrame,
    after: DataFrame,
) -> DataFrame:
    """Diff the two saved tables, checking only cells that match a new alias since no others can change."""
    fields = Fields(df)
    category_fields = list(rules.category_fields)
    unpivoted = df.select(
        *rules.position,
        unpivot_fields(
            {name: normalize_key(fields.text(name)) for name in category_fields}
        ),
    )
    cells = skew_join(
        unpivoted.withColumnRenamed("value", "spelling"),
        new_aliases,
        ["field", "spelling"],
        "left_semi",
    )
    value = F.map_from_arrays(
        F.lit(category_fields), F.array(*map(column, category_fields))
    )[F.col("field")]
    for name, snapshot in {"old_value": before, "new_value": after}.items():
        categories = snapshot.select(*rules.position, *category_fields)
        matched = sparse_skew_join(
            categories, materialize(cells), rules.position, "inner", skewed=False
        )
        cells = matched.select(*cells.columns, value.alias(name))
    return cells.filter(~F.equal_null("old_value", "new_value"))
