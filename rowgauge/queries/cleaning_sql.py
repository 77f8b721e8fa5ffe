"""DuckDB reference SQL for the cleaning queries."""

from rowgauge.queries import data_sql as sql
from rowgauge.queries import jobs_sql

TRIM_TEXT_FIELDS = f"SELECT * FROM {sql.trimmed(sql.DEALS)}"

STANDARDIZE_CATEGORIES = (
    f"SELECT row_id, {sql.listed(sql.CATEGORY_FIELDS)} FROM {sql.tidied('crm_deals')}"
)

NORMALIZE_COMPANY_NAMES = f"""
    SELECT row_id, {sql.blank("company_name")} AS is_blank, {sql.COMPANY_KEY} AS company_key,
        CASE WHEN NOT is_blank THEN {sql.title("company_key")} END AS display_name
    FROM crm_deals"""

FLAG_EMAILS = f"""
    SELECT row_id, contact_email, coalesce({sql.is_valid_email(sql.strip("contact_email"))}, false) AS email_valid,
        NOT email_valid AND NOT {sql.blank("contact_email")} AS needs_review
    FROM crm_deals"""

PARSE_AND_FLAG_DATES = f"SELECT row_id, {sql.listed(sql.DATE_FIELDS)}, date_flag FROM {sql.with_flags(sql.trimmed(sql.DEALS))}"

FLAG_FINANCIALS = f"SELECT row_id, revenue_usd, ebitda_usd, financial_flag FROM {sql.with_flags(sql.DEALS)}"

_STAGE_CTES = f"""
    trimmed AS {sql.trimmed(sql.DEALS)},
    tidied AS {sql.tidied(sql.DEALS)},
    cleaned AS {sql.with_flags(sql.deduplicate("tidied"))}"""


def _select_changes(
    step: str, before_table: str, after_table: str, fields: list[str]
) -> str:
    return f"""
        SELECT row_id, '{step}' AS step, field, old.value AS old_value, new.value AS new_value
        FROM {sql.cells(before_table, fields)} AS old JOIN {sql.cells(after_table, fields)} AS new USING (row_id, field)
        WHERE coalesce(old.value, '') <> coalesce(new.value, '')"""


_TRIMS = _select_changes("whitespace_trim", "crm_deals", "trimmed", sql.TEXT_FIELDS)
_STANDARDIZATIONS = _select_changes(
    "standardization", "trimmed", "tidied", sql.CATEGORY_FIELDS
)

REMEDIATION_AUDIT_LOG = f"""
    WITH {_STAGE_CTES}, entries (place, step, field, records_changed, records_flagged) AS (
        SELECT list_position({sql.FIELDS}, field), step, field, count(*), NULL FROM ({_TRIMS}) GROUP BY step, field
        UNION ALL
        SELECT 100 + list_position({sql.CATEGORY_FIELDS}, field), field || '_standardization', field, count(row_id), NULL
        FROM (SELECT unnest({sql.CATEGORY_FIELDS}) AS field) LEFT JOIN ({_STANDARDIZATIONS}) USING (field) GROUP BY field
        UNION ALL
        SELECT 201, 'email_validation_flag', 'contact_email', NULL, count(*)
        FROM trimmed WHERE NOT {sql.is_valid_email("contact_email")}
        UNION ALL
        SELECT 202, 'duplicate_flagging', 'company_name+date_sourced', NULL, count(*) - (SELECT count(*) FROM cleaned)
        FROM trimmed
        UNION ALL
        SELECT 203, 'date_validation_flag', 'dates', NULL, count(*) FROM cleaned WHERE date_flag <> ''
        UNION ALL
        SELECT 204, 'financial_outlier_flag', 'financials', NULL, count(*) FROM cleaned WHERE financial_flag <> '')
    SELECT (row_number() OVER (ORDER BY place))::INT AS step_no, * EXCLUDE (place) FROM entries"""

CELL_CHANGE_HISTORY = f"""
    WITH {_STAGE_CTES}, changes AS (
        {_TRIMS} UNION ALL {_STANDARDIZATIONS}
        UNION ALL
        SELECT row_id, 'date_parse', field, value, NULL FROM {sql.cells("trimmed", sql.DATE_FIELDS)}
        WHERE value IS NOT NULL AND {sql.day("value")} IS NULL AND row_id IN (SELECT row_id FROM cleaned))
    SELECT *, row_id IN (SELECT row_id FROM cleaned) AS survived FROM changes"""

REMEDIATION_IMPACT = f"""
    WITH {_STAGE_CTES}, corrections AS ({_STANDARDIZATIONS})
    SELECT old.total_records AS records_in, new.total_records AS records_out,
        old.total_records - new.total_records AS duplicates_removed,
        {sql.tenths("new.composite_score - old.composite_score")} AS composite_gain,
        {sql.tenths("new.consistency - old.consistency")} AS consistency_gain,
        (SELECT count(DISTINCT field)::INT FROM corrections) AS fields_standardized,
        (SELECT count(*) FROM corrections) AS values_corrected
    FROM ({jobs_sql.PROFILE_RAW_DEALS}) AS old POSITIONAL JOIN ({jobs_sql.REMEDIATE_AND_REPROFILE}) AS new"""

_ISSUES = [
    ("INVALID_EMAIL", "contact_email", f"NOT {sql.is_valid_email('contact_email')}"),
    ("INVALID_SEQUENCE", "date_reviewed", "date_reviewed < date_sourced"),
    *(("FUTURE_DATE", name, f"{name} > {sql.AUDIT_DATE}") for name in sql.DATE_FIELDS),
    ("REVENUE_OUTLIER", "revenue_usd", sql.REVENUE_OUTLIER),
    ("NEGATIVE_EBITDA", "ebitda_usd", "ebitda_usd < 0"),
    *(
        (
            "UNKNOWN_CATEGORY",
            name,
            f"{name} IS NOT NULL AND NOT {sql.allowed(name, name)}",
        )
        for name in sql.CATEGORY_FIELDS
    ),
    *(("MISSING_CRITICAL", name, f"{name} IS NULL") for name in sql.CRITICAL_FIELDS),
]

MANUAL_REVIEW_QUEUE = f"WITH cleaned AS {sql.CLEANED_DEALS} " + sql.union_all(
    f"""SELECT row_id, '{issue}' AS issue, '{name}' AS field, deal_id, company_name, deal_owner
        FROM cleaned WHERE {condition}"""
    for issue, name, condition in _ISSUES
)

SUGGEST_CATEGORY_ALIASES = sql.ALIAS_SUGGESTIONS

_ALTERNATE_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{8}|[0-9]{4}-[0-9-]+[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?"

SUGGEST_CELL_REPAIRS = rf"""
    WITH trimmed AS {sql.trimmed("crm_deals")}
    SELECT row_id, field, value AS old_value,
        try_strptime(regexp_extract(value, '[^ T]*'), ['%m/%d/%Y', '%Y%m%d', '%Y-%m-%d'])::DATE::VARCHAR AS new_value
    FROM {sql.cells("trimmed", sql.DATE_FIELDS)}
    WHERE regexp_full_match(value, '{_ALTERNATE_DATE_PATTERN}') AND new_value IS NOT NULL
    UNION ALL
    SELECT row_id, field, value, regexp_replace(
        regexp_replace(regexp_replace(value, '^<|>$', '', 'g'), ' at |\(at\)|@@', '@', 'g'), ',([a-zA-Z]+)$', '.\1')
        AS address
    FROM {sql.cells("trimmed", ["contact_email"])}
    WHERE NOT {sql.is_valid_email("value")} AND {sql.is_valid_email("address")}"""

ALIAS_USAGE = f"""
    WITH trimmed AS {sql.trimmed("crm_deals")}
    SELECT field_name, dirty, clean, count(value) AS records_matched, {sql.count("value <> clean")} AS records_changed,
        count(DISTINCT deal_owner) FILTER (WHERE value <> clean) AS owners,
        (field_name, clean) IN (SELECT (field_name, allowed_value) FROM allowed_values) AS target_allowed
    FROM value_aliases
    LEFT JOIN {sql.cells("trimmed", sql.CATEGORY_FIELDS, "deal_owner")} ON field = field_name AND lower(value) = dirty
    GROUP BY field_name, dirty, clean"""

REMEDIATE_EVENTS = f"""
    WITH tidied AS (
        SELECT event_id, ts, user_id,
            CASE kind WHEN '' THEN NULL WHEN 'signup' THEN 'Sign-Up' WHEN 'view' THEN 'Page View'
                ELSE {sql.title("kind")} END AS event_type,
            {sql.nan_to_null("value")} AS value, nullif({sql.strip("props")}, '') AS props
        FROM (SELECT *, {sql.normalize_key("event_type")} AS kind FROM events))
    SELECT event_id, ts::DATE AS event_day, user_id, event_type, value, props,
        count(*) OVER (PARTITION BY event_id) - 1 AS copies_dropped,
        CASE WHEN ts::DATE > DATE '2024-01-28' THEN 'FUTURE_DATE' ELSE '' END AS date_flag,
        CASE WHEN value < 1 OR value > 200 THEN 'VALUE_OUTLIER' ELSE '' END AS value_flag
    FROM tidied
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ts NULLS LAST, user_id NULLS LAST, event_type NULLS LAST, value NULLS LAST, props NULLS LAST) = 1"""
