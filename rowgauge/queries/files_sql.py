"""DuckDB SQL for the queries on CSV exports and job output files."""

from rowgauge.queries import data_sql as sql
from rowgauge.queries import jobs_sql, profiling_sql

REJECTED_EXPORT_RECORDS = f"""
    SELECT file_id, line_no,
        CASE WHEN cells IS NULL THEN 'BAD_QUOTING' WHEN len(cells) < len(header) THEN 'TOO_FEW_CELLS'
            ELSE 'TOO_MANY_CELLS' END AS reason,
        len(header)::INT AS cells_expected, len(cells)::INT AS cells_found, record_text
    FROM {sql.EXPORT_RECORDS}
    WHERE NOT is_header AND len(cells) IS DISTINCT FROM len(header)"""

INFER_EXPORT_TYPES = f"""
    WITH cells AS (
        SELECT file_id, is_header, unnest(range(1, len(cells) + 1))::INT AS column_no, unnest(header) AS column_name,
            unnest(cells) AS cell
        FROM {sql.EXPORT_RECORDS} WHERE len(cells) = len(header)
    ), counts AS (
        SELECT file_id, column_no, column_name,
            {sql.count("NOT is_header")} AS records,
            {sql.count(f"NOT is_header AND {sql.is_missing_token('cell')}")} AS missing,
            {sql.count(f"NOT is_header AND NOT {sql.is_missing_token('cell')} AND {sql.number('cell')} IS NULL")}
                AS non_numeric,
            {sql.count("NOT is_header AND regexp_full_match(cell, ' *[+-]?[0-9]{1,18} *')")} AS whole
        FROM cells GROUP BY ALL)
    SELECT file_id, column_no, column_name,
        CASE WHEN non_numeric > 0 OR records = 0 THEN 'string' WHEN whole = records THEN 'bigint' ELSE 'double' END
            AS inferred_type,
        records, missing, non_numeric
    FROM counts"""

_REQUIRED_CLEANING_FIELDS = [
    "company_name",
    "contact_email",
    *sql.DATE_FIELDS,
    *sql.CATEGORY_FIELDS,
]

EXPORT_HEADER_DRIFT = f"""
    WITH files AS (
        SELECT file_id, header, count(*) - 1 AS records, {sql.FIELDS} AS fields FROM {sql.EXPORT_RECORDS} GROUP BY ALL
    ), placed AS (
        SELECT *, [list_position(header, name) FOR name IN fields IF list_contains(header, name)] AS places FROM files)
    SELECT file_id, records,
        coalesce(array_to_string([name FOR name IN fields IF NOT list_contains(header, name)], ','), '')
            AS missing_fields,
        coalesce(array_to_string([name FOR name IN header IF NOT list_contains(fields, name)], ','), '')
            AS unknown_columns,
        places <> list_sort(places) AS reordered,
        list_has_all(header, ['company_name', 'date_sourced']) AS can_profile,
        list_has_all(header, {_REQUIRED_CLEANING_FIELDS}) AS can_remediate
    FROM placed"""

SCORECARD_PER_EXPORT = sql.scorecard(
    sql.LOADED_EXPORTS, by="file_id", within="file_id", headed=True
)

_BASELINE_COMPARISON = sql.union_all(
    f"""SELECT file_id, '{dimension}' AS dimension, '{rule}' AS rule, {evaluated} AS records, records - {passed} AS failed,
            (SELECT {evaluated} FROM deals) AS usual_records, (SELECT {evaluated} - {passed} FROM deals) AS usual_failed
        FROM loaded WHERE list_has_all(header, {required_columns}) GROUP BY file_id"""
    for dimension, rule, passed, evaluated, required_columns in sql.RULES
)

EXPORT_QUALITY_REGRESSIONS = f"""
    WITH loaded AS {sql.LOADED_EXPORTS}, deals AS {sql.DEALS}
    SELECT file_id, dimension, rule, records, {sql.percent("failed", "records")} AS failed_pct,
        {sql.percent("usual_failed", "usual_records")} AS usual_failed_pct,
        (failed / records - usual_failed / usual_records)
            / sqrt(pooled * (1 - pooled) * (1 / records + 1 / usual_records)) AS z_score
    FROM (SELECT *, (failed + usual_failed) / (records + usual_records) AS pooled FROM ({_BASELINE_COMPARISON}))
    WHERE failed_pct > usual_failed_pct AND z_score >= 3"""

RESENT_EXPORT_FILES = """
    SELECT file_id, min(file_id) OVER (PARTITION BY lines) AS first_file_id, len(lines) - 1 AS records
    FROM (SELECT file_id, list(record_text ORDER BY record_text) AS lines FROM export_lines GROUP BY file_id)
    WHERE records > 0 QUALIFY file_id > first_file_id"""

_ROUNDTRIP_TEXT_COLUMNS = sql.listed(
    f"CASE WHEN NOT {sql.is_missing_token(name)} THEN {name} END AS {name}"
    for name in sql.TEXT_FIELDS
)

SCORED_CSV_ROUNDTRIP = (
    f"SELECT * REPLACE ({_ROUNDTRIP_TEXT_COLUMNS}) FROM {sql.with_scores(sql.DEALS)}"
)


def _unpivot_metrics(section: str, item_expr: str, metrics: str, query: str) -> str:
    value_exprs = sql.listed(f"{metric}::DOUBLE" for metric in metrics.split())
    return f"""
        SELECT '{section}' AS section, {item_expr} AS item, unnest({metrics.split()}) AS metric, unnest([{value_exprs}]) AS value
        FROM ({query})"""


_TABLE_SIZE = "SELECT count(*) AS total_records, 21 AS total_columns FROM crm_deals"
_CARDINALITY = f"SELECT * FROM ({profiling_sql.CATEGORY_CARDINALITY}) WHERE field IN ('industry', 'focus_area')"

PROFILE_REPORT_ROUNDTRIP = sql.union_all(
    _unpivot_metrics(*section_spec)
    for section_spec in [
        ("summary", "''", "total_records total_columns", _TABLE_SIZE),
        (
            "scorecard",
            "''",
            "composite_score completeness consistency accuracy uniqueness",
            jobs_sql.PROFILE_RAW_DEALS,
        ),
        (
            "completeness",
            "field",
            "total populated missing completeness_pct",
            profiling_sql.FIELD_COMPLETENESS,
        ),
        (
            "consistency",
            "field",
            "valid invalid consistency_pct",
            profiling_sql.CATEGORY_CONSISTENCY,
        ),
        ("consistency", "field", "unique_values expected_unique", _CARDINALITY),
        (
            "accuracy",
            "check_name",
            "valid invalid accuracy_pct",
            profiling_sql.ACCURACY_CHECKS,
        ),
        (
            "uniqueness",
            "''",
            "total_records duplicate_records unique_records",
            profiling_sql.UNIQUENESS_SUMMARY,
        ),
        ("uniqueness", "''", "uniqueness_pct", profiling_sql.UNIQUENESS_SUMMARY),
    ]
)
