"""DuckDB SQL for the results of the end-to-end jobs."""

from rowgauge.queries import data_sql as sql

INGEST_DEAL_EXPORTS = f"SELECT * EXCLUDE (header) FROM {sql.LOADED_EXPORTS}"

PROFILE_RAW_DEALS = sql.scorecard(sql.DEALS)

REMEDIATE_DEALS = f"SELECT * FROM {sql.CLEANED_DEALS}"

REMEDIATE_AND_REPROFILE = sql.scorecard(sql.dates_as_text(sql.CLEANED_DEALS))

COMPARE_SAVED_REPORTS = sql.comparison(PROFILE_RAW_DEALS, REMEDIATE_AND_REPROFILE)

FULL_AUDIT_OF_EXPORTS = f"""
    WITH loaded AS {sql.LOADED_EXPORTS}
    SELECT * FROM (
        SELECT 'raw' AS phase, * FROM ({sql.scorecard("loaded")})
        UNION ALL
        SELECT 'cleaned', * FROM ({sql.scorecard(sql.dates_as_text(sql.cleaned("loaded", "file_id, line_no")))}))
    WHERE total_records > 0"""

APPEND_NEW_EXPORTS = f"""
    WITH everything AS (SELECT * FROM {sql.DEALS} UNION ALL BY NAME SELECT * FROM {sql.LOADED_EXPORTS})
    SELECT file_id, line_no, {sql.COLUMN_LIST}, date_flag, financial_flag
    FROM {sql.cleaned("everything", "file_id NULLS FIRST, line_no")}
    WHERE file_id IS NOT NULL"""

MERGE_DEAL_UPDATES = f"""
    WITH winners AS (
        SELECT *, {sql.strip("deal_id")} AS id FROM {sql.without_nan("deal_updates")} WHERE id <> ''
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1)
    SELECT 'table' AS origin, row_id AS origin_id, {sql.COLUMN_LIST} FROM {sql.DEALS}
    WHERE coalesce({sql.strip("deal_id")}, '') NOT IN (SELECT id FROM winners)
    UNION ALL
    SELECT 'update', update_id, {sql.COLUMN_LIST} FROM winners WHERE NOT is_deleted"""


def _apply_fix(name: str) -> str:
    new_value = f"new_values[list_position(names, '{name}')]"
    typed_value = sql.number(new_value) if name in sql.AMOUNT_FIELDS else new_value
    return (
        f"CASE WHEN list_contains(names, '{name}') THEN {typed_value} ELSE {name} END"
    )


APPLY_REVIEW_FIXES = f"""
    WITH winners AS (
        SELECT * FROM (SELECT *, nullif({sql.strip("new_value")}, '') AS typed FROM review_fixes)
        WHERE field_name IN {tuple(sql.TEXT_FIELDS)}
            OR (field_name IN {tuple(sql.AMOUNT_FIELDS)} AND (typed IS NULL OR {sql.number("typed")} IS NOT NULL))
        QUALIFY row_number() OVER (PARTITION BY row_id, field_name ORDER BY fixed_at DESC, fix_id DESC) = 1
    ), per_row AS (
        SELECT row_id, list(field_name ORDER BY fix_id) AS names, list(typed ORDER BY fix_id) AS new_values
        FROM winners GROUP BY row_id)
    SELECT row_id, {sql.listed(f"{_apply_fix(name)} AS {name}" for name in sql.FIELDS)},
        coalesce(len(names), 0)::INT AS cells_fixed
    FROM {sql.DEALS} LEFT JOIN per_row USING (row_id)"""

AUDIT_CURRENT_DEALS = f"""
    WITH merged AS ({MERGE_DEAL_UPDATES})
    SELECT * FROM (
        SELECT 'current' AS phase, * FROM ({sql.scorecard("merged")})
        UNION ALL
        SELECT 'cleaned', * FROM ({sql.scorecard(sql.dates_as_text(sql.cleaned("merged", "origin, origin_id")))}))
    WHERE total_records > 0"""

_CSV_COLUMNS = sql.listed(
    f"nullif({name}::VARCHAR, '') AS {name}"
    for name in [*sql.FIELDS, "date_flag", "financial_flag"]
)

PUBLISH_AUDIT_RESULTS = f"""
    WITH corrected AS ({APPLY_REVIEW_FIXES}) SELECT row_id, {_CSV_COLUMNS} FROM {sql.cleaned("corrected")}"""

ADOPT_ALIASES_AND_REAUDIT = f"""
    WITH saved AS {sql.CLEANED_DEALS}, typed AS (
        SELECT row_id, field, {sql.normalize_key("value")} AS spelling FROM {sql.cells("crm_deals", sql.CATEGORY_FIELDS)})
    SELECT row_id, field, spelling, value AS old_value, suggestion AS new_value
    FROM typed
    JOIN {sql.cells("saved", sql.CATEGORY_FIELDS)} USING (row_id, field)
    JOIN ({sql.ALIAS_SUGGESTIONS}) USING (field, spelling)
    WHERE value <> suggestion"""
