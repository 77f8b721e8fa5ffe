"""Twelve data quality checks on a deal table, published as views for SQL analysts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgauge.functions.fields import Fields, explode_rows
from rowgauge.operators import listings
from rowgauge.operators.categories import count_nonstandard_values, nonstandard_values
from rowgauge.operators.duplicates import (
    get_group_members,
    list_groups,
    list_groups_paginated,
    find_duplicate_groups,
)
from rowgauge.presets.deals import DATE_FIELDS, EBITDA_NOT_NEGATIVE
from rowgauge.rules import RuleSet
from rowgauge.scale.joins import union_all

KEY_FIELDS = (
    "deal_id",
    "company_name",
    "industry",
    "focus_area",
    "revenue_usd",
    "ebitda_usd",
    "contact_email",
)
CHECKED_CATEGORIES = {
    "industry": "2a",
    "deal_stage": "2b",
    "deal_type": "2c",
    "source": "2d",
}
IDS_PER_PAGE = 500

_GROUP_COLUMNS = ("normalized_company", "date_sourced")
_FUTURE = "no_future_dates"
_REVERSED = "date_sequence_sourced_reviewed"
_OUT_OF_RANGE = "revenue_range"


class DealChecks:
    """Data quality checks on raw deals. Each check runs independently, with no prior cleaning."""

    def __init__(self, deals: DataFrame, rules: RuleSet) -> None:
        self._deals = deals
        self._rules = rules
        self._identity = [
            *Fields(deals).present(rules.position),
            "deal_id",
            "company_name",
        ]

    def missing_values(self) -> DataFrame:
        """Count missing values in each of the seven key fields."""
        return listings.missing_values(self._deals, KEY_FIELDS)

    def nonstandard_values(self) -> DataFrame:
        """Return category values that do not exactly match an allowed value, with their counts."""
        return nonstandard_values(self._deals, self._rules, tuple(CHECKED_CATEGORIES))

    def future_dates(self) -> DataFrame:
        """Return deals with a date after the audit date."""
        return self._failing(_FUTURE, *DATE_FIELDS)

    def reversed_dates(self) -> DataFrame:
        """Return deals whose review date precedes their sourcing date."""
        return self._failing(_REVERSED, "date_sourced", "date_reviewed")

    def revenue_out_of_range(self) -> DataFrame:
        """Return deals with revenue outside the expected range."""
        return self._failing(_OUT_OF_RANGE, "revenue_usd", "ebitda_usd")

    def negative_ebitda(self) -> DataFrame:
        """Return deals with negative EBITDA, including their EBITDA margin."""
        negative_df = listings.find_negative_margin_rows(
            self._deals, "ebitda_usd", "revenue_usd", self._identity
        )
        return negative_df.withColumnRenamed("margin_pct", "ebitda_margin_pct")

    def malformed_emails(self) -> DataFrame:
        """Return deals whose email fails a basic format check."""
        return listings.malformed_email_rows(
            self._deals, "contact_email", self._identity
        )

    def duplicate_groups(self) -> DataFrame:
        """Return one row per duplicate group (same company and sourcing date), with all its deal IDs."""
        return list_groups(
            self._duplicates, _GROUP_COLUMNS, "deal_id"
        ).withColumnRenamed("ids", "deal_ids")

    def duplicate_group_pages(
        self, page_size: int = IDS_PER_PAGE, *, in_order: bool = True
    ) -> DataFrame:
        """Return duplicate groups with one row per page of IDs, to support groups of any size."""
        pages = list_groups_paginated(
            self._duplicates, _GROUP_COLUMNS, "deal_id", page_size, in_order=in_order
        )
        return pages.withColumnRenamed("ids", "deal_ids")

    def summary(self) -> DataFrame:
        """Return a one-row summary of critical field completeness, industry consistency and uniqueness."""
        required_fields = [
            name for name in self._rules.critical_fields if name != "deal_id"
        ]
        return listings.summary(self._deals, self._rules, required_fields, "industry")

    def suite(self) -> dict[tuple[str, str], DataFrame]:
        """Return all twelve check results, keyed by check ID and name."""
        category_results = {
            (check_id, f"nonstandard_{field}"): self._spellings(field)
            for field, check_id in CHECKED_CATEGORIES.items()
        }
        return {
            ("1a", "missing_values"): self.missing_values(),
            **category_results,
            ("3a", "future_dates"): self.future_dates(),
            ("3b", "reversed_dates"): self.reversed_dates(),
            ("3c", "revenue_out_of_range"): self.revenue_out_of_range(),
            ("3d", "negative_ebitda"): self.negative_ebitda(),
            ("3e", "malformed_emails"): self.malformed_emails(),
            ("4a", "duplicate_groups"): self.duplicate_groups().orderBy(
                F.desc("occurrence_count")
            ),
            ("5", "summary"): self.summary(),
        }

    def result_sizes(self) -> DataFrame:
        """Count ``result_rows`` per ``check_id`` in three scans: row checks, category values and duplicate keys."""
        fields = self._rules.fields_of(self._deals)
        checks = self._rules.checks
        count_exprs = {
            "1a": F.lit(len(KEY_FIELDS)),
            **dict.fromkeys(CHECKED_CATEGORIES.values(), F.lit(0)),
            "3a": F.count_if(checks[_FUTURE].fails(fields)),
            "3b": F.count_if(checks[_REVERSED].fails(fields)),
            "3c": F.count_if(checks[_OUT_OF_RANGE].fails(fields)),
            "3d": F.count_if(EBITDA_NOT_NEGATIVE.fails(fields)),
            "3e": F.count_if(listings.is_malformed_email(fields["contact_email"])),
            "5": F.lit(1),
        }
        exploded_counts = explode_rows(
            (
                (F.lit(check_id), count.cast("long"))
                for check_id, count in count_exprs.items()
            ),
            "check_id",
            "rows",
        )
        nonstandard_counts = (
            count_nonstandard_values(
                self._deals, self._rules, tuple(CHECKED_CATEGORIES)
            )
            .groupBy("field")
            .count()
        )
        count_dfs = [
            self._deals.select(exploded_counts),
            nonstandard_counts.replace(CHECKED_CATEGORIES).toDF("check_id", "rows"),
            self._repeated.agg(
                F.lit("4a").alias("check_id"), F.count("*").alias("rows")
            ),
        ]
        return (
            union_all(count_dfs)
            .groupBy("check_id")
            .agg(F.sum("rows").alias("result_rows"))
        )

    @cached_property
    def _keyed(self) -> DataFrame:
        key_exprs = listings.build_simple_duplicate_key(self._deals, self._rules)
        key_columns = (
            expr.alias(name)
            for expr, name in zip(key_exprs, _GROUP_COLUMNS, strict=True)
        )
        return self._deals.select(
            *key_columns, *Fields(self._deals).present(self._rules.position), "deal_id"
        )

    @cached_property
    def _repeated(self) -> DataFrame:
        return find_duplicate_groups(self._keyed, _GROUP_COLUMNS)

    @cached_property
    def _duplicates(self) -> DataFrame:
        return get_group_members(self._keyed, self._repeated, _GROUP_COLUMNS)

    def _spellings(self, field: str) -> DataFrame:
        return nonstandard_values(
            self._deals, self._rules, [field], lazily=True
        ).orderBy("rank_no", "value")

    def _failing(self, check_name: str, *extra_columns: str) -> DataFrame:
        output_columns = [*self._identity, *extra_columns]
        return listings.find_failing_rows(
            self._deals,
            self._rules.checks[check_name],
            output_columns,
            self._rules.date_layout,
        )


def publish_checks(
    spark: SparkSession, table_name: str, rules: RuleSet, page_size: int = IDS_PER_PAGE
) -> DataFrame:
    """Make each check on a catalog table a session view, such as ``check_3a_future_dates``.

    Beside check 4a, ``check_4a_duplicate_group_pages`` lists the same ids in rows of about ``page_size``.
    Returns each ``check_id`` with its ``view_name`` and number of ``result_rows``.
    """
    checks = DealChecks(spark.table(table_name), rules)
    view_names = {}
    for (check_id, check_name), result in checks.suite().items():
        view_names[check_id] = f"check_{check_id}_{check_name}"
        result.createOrReplaceTempView(view_names[check_id])
    checks.duplicate_group_pages(page_size, in_order=False).createOrReplaceTempView(
        "check_4a_duplicate_group_pages"
    )
    row_counts = checks.result_sizes().select(
        "check_id", F.col("check_id").alias("view_name"), "result_rows"
    )
    return row_counts.replace(view_names, subset=["view_name"])
