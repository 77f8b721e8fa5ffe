"""DuckDB reference SQL for the check suite."""

from rowgauge.queries import data_sql as sql


def _percent_half_up(numerator: str, denominator: str) -> str:
    return f"(((2000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0))::DOUBLE / 10)"


def _count_populated(name: str) -> str:
    return (
        f"count({name})"
        if name in sql.AMOUNT_FIELDS
        else f"count(nullif(trim({name}, ' '), ''))"
    )


def _select_deals_where(columns: str, condition: str) -> str:
    return f"SELECT row_id, deal_id, company_name, {columns} FROM {sql.DEALS} WHERE {condition}"


MISSING_VALUE_CHECK = sql.union_all(
    f"""SELECT '{name}' AS field, count(*) AS total_records, count(*) - {_count_populated(name)} AS missing,
            {_percent_half_up(_count_populated(name), "count(*)")} AS completeness_pct
        FROM {sql.DEALS}"""
    for name in [
        "deal_id",
        "company_name",
        "industry",
        "focus_area",
        "revenue_usd",
        "ebitda_usd",
        "contact_email",
    ]
)

NONSTANDARD_VALUES = f"""
    SELECT field, value, count(*) AS record_count,
        (rank() OVER (PARTITION BY field ORDER BY count(*) DESC))::INT AS rank_no
    FROM {sql.cells("crm_deals", ["industry", "deal_stage", "deal_type", "source"])}
    ANTI JOIN allowed_values ON field_name = field AND allowed_value = value
    WHERE value IS NOT NULL GROUP BY field, value"""

FUTURE_DATE_ROWS = _select_deals_where(sql.listed(sql.DATE_FIELDS), sql.HAS_FUTURE_DATE)

DATE_SEQUENCE_ROWS = _select_deals_where(
    "date_sourced, date_reviewed", sql.HAS_REVERSED_DATES
)

REVENUE_OUT_OF_RANGE_ROWS = _select_deals_where(
    "revenue_usd, ebitda_usd", sql.REVENUE_OUTLIER
)

_MARGIN = sql.percent("ebitda_usd", "revenue_usd")
_ROUNDED_MARGIN = f"coalesce(round(try_cast({_MARGIN}::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE, {_MARGIN})"

NEGATIVE_EBITDA_ROWS = _select_deals_where(
    f"revenue_usd, ebitda_usd, {_ROUNDED_MARGIN} AS ebitda_margin_pct", "ebitda_usd < 0"
)

MALFORMED_EMAIL_ROWS = _select_deals_where(
    "contact_email", "nullif(contact_email, '') NOT LIKE '%_@_%.__%'"
)

_KEY_GROUPS = """
    SELECT lower(trim(company_name, ' ')) AS normalized_company, date_sourced, count(*) AS occurrence_count,
        string_agg(deal_id, ',' ORDER BY deal_id) AS deal_ids
    FROM crm_deals GROUP BY ALL"""

DUPLICATE_GROUPS = f"SELECT * FROM ({_KEY_GROUPS}) WHERE occurrence_count > 1"

DUPLICATE_GROUP_PAGES = """
    SELECT normalized_company, date_sourced, occurrence_count, page_no,
        string_agg(deal_id, ',' ORDER BY deal_id) AS deal_ids
    FROM (
        SELECT lower(trim(company_name, ' ')) AS normalized_company, date_sourced, deal_id,
            count(*) OVER same_key AS occurrence_count,
            (row_number() OVER (same_key ORDER BY deal_id NULLS FIRST) - 1) // 500 + 1 AS page_no
        FROM crm_deals WINDOW same_key AS (PARTITION BY normalized_company, date_sourced))
    WHERE occurrence_count > 1 GROUP BY ALL"""

_POPULATED_CELL_COUNT = " + ".join(
    map(
        _count_populated,
        ["company_name", "industry", "deal_type", "deal_stage", "deal_owner"],
    )
)

SUMMARY_CHECK = f"""
    SELECT count(*) AS total_records,
        {_percent_half_up(f"{_POPULATED_CELL_COUNT} + count(date_sourced)", "count(*) * 6")} AS critical_field_completeness_pct,
        {_percent_half_up(sql.count(sql.allowed("industry", "industry")), "count(industry)")} AS industry_consistency_pct,
        {_percent_half_up(f"SELECT count(*) FROM ({_KEY_GROUPS})", "count(*)")} AS uniqueness_pct
    FROM crm_deals"""

_SUITE = {
    "1a": f"({MISSING_VALUE_CHECK})",
    "2a": f"({NONSTANDARD_VALUES}) WHERE field = 'industry'",
    "2b": f"({NONSTANDARD_VALUES}) WHERE field = 'deal_stage'",
    "2c": f"({NONSTANDARD_VALUES}) WHERE field = 'deal_type'",
    "2d": f"({NONSTANDARD_VALUES}) WHERE field = 'source'",
    "3a": f"({FUTURE_DATE_ROWS})",
    "3b": f"({DATE_SEQUENCE_ROWS})",
    "3c": f"({REVENUE_OUT_OF_RANGE_ROWS})",
    "3d": f"({NEGATIVE_EBITDA_ROWS})",
    "3e": f"({MALFORMED_EMAIL_ROWS})",
    "4a": f"({DUPLICATE_GROUPS})",
    "5": f"({SUMMARY_CHECK})",
}

RUN_SQL_CHECKS = sql.union_all(
    f"SELECT '{check_id}' AS check_id, count(*) AS result_rows FROM {subquery}"
    for check_id, subquery in _SUITE.items()
)
