"""Reusable DuckDB SQL fragments for the deal quality rules, shared by the other ``*_sql`` modules.

This module imports nothing from the Spark code, so a shared bug cannot go undetected in both implementations.
"""

from __future__ import annotations

from collections.abc import Iterable

FIELDS = (
    "deal_id company_name industry focus_area deal_type source intermediary deal_stage deal_owner "
    "date_sourced date_reviewed stage_date revenue_usd ebitda_usd deal_size_usd "
    "primary_contact contact_email contact_phone city state notes"
).split()
AMOUNT_FIELDS = ["revenue_usd", "ebitda_usd", "deal_size_usd"]
TEXT_FIELDS = [name for name in FIELDS if name not in AMOUNT_FIELDS]
DATE_FIELDS = ["date_sourced", "date_reviewed", "stage_date"]
CATEGORY_FIELDS = ["industry", "focus_area", "deal_type", "deal_stage", "source"]
CRITICAL_FIELDS = [
    "deal_id",
    "company_name",
    "industry",
    "deal_type",
    "deal_stage",
    "deal_owner",
    "date_sourced",
]
SCORED_FIELDS = [
    *CRITICAL_FIELDS,
    "focus_area",
    "source",
    *AMOUNT_FIELDS,
    "primary_contact",
    "contact_email",
]

AUDIT_DATE = "DATE '2026-04-09'"

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"
_CSV_CELL_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'


def listed(parts: Iterable[str]) -> str:
    """Join SQL fragments into a comma-separated list."""
    return ", ".join(parts)


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def strip(expr: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_key(expr: str) -> str:
    """Trim and lowercase a string, replacing null with an empty string."""
    return f"coalesce(lower({strip(expr)}), '')"


def blank(name: str) -> str:
    """Check whether a deal field is null, empty or whitespace-only."""
    return (
        f"({name} IS NULL)"
        if name in AMOUNT_FIELDS
        else f"(coalesce({strip(name)}, '') = '')"
    )


def title(expr: str) -> str:
    """Convert a lowercase string to title case."""
    tokens = f"regexp_extract_all({expr}, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || run[2:]), '')"


def day(expr: str) -> str:
    """Parse a string as a date, returning null if it is invalid."""
    has_date_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AND {expr} NOT LIKE '0000%'"
    return f"(CASE WHEN {has_date_format} THEN try_cast({expr} AS DATE) END)"


def number(expr: str) -> str:
    """Parse a string as a double, returning null if it is not a finite number."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def is_missing_token(expr: str) -> str:
    """Check whether a CSV cell is a missing-value token."""
    return (
        f"({expr} IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
        "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))"
    )


def is_valid_email(expr: str) -> str:
    """Check whether a string has a valid email format."""
    return rf"regexp_full_match({expr}, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}\n?')"


def allowed(field: str, value: str) -> str:
    """Check whether a value is one of the field's allowed values. The result is never null."""
    return f"coalesce({value} IN (SELECT allowed_value FROM allowed_values WHERE field_name = '{field}'), false)"


def standardize(field: str) -> str:
    """Map a category field to its canonical value by alias lookup, falling back to title case."""
    alias_lookup = f"(SELECT clean FROM value_aliases WHERE field_name = '{field}' AND dirty = {normalize_key(field)})"
    return f"(CASE WHEN {normalize_key(field)} <> '' THEN coalesce({alias_lookup}, {title(normalize_key(field))}) END)"


def edit_distance(a: str, b: str) -> str:
    """Compute Levenshtein distance in code points. DuckDB counts bytes, so non-ASCII strings are recoded first."""
    alphabet = f"array_to_string(list_sort(list_distinct(regexp_extract_all({a} || {b}, '(?s).'))), '')"
    ascii_chars = "array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '')"
    recoded_distance = f"levenshtein(translate({a}, {alphabet}, {ascii_chars}), translate({b}, {alphabet}, {ascii_chars}))"
    return f"(CASE WHEN strlen({a} || {b}) = length({a} || {b}) THEN levenshtein({a}, {b}) ELSE {recoded_distance} END)::INT"


def count(condition: str) -> str:
    """Count the rows that match a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage, returning null if the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0) * 100)"


def tenths(value: str) -> str:
    """Round to one decimal place using half-even rounding."""
    return f"(round_even(({value}) * 10, 0) / 10)"


def band(score: str) -> str:
    """Map a score to its quality band label."""
    return f"""(
        CASE WHEN {score} < 50 THEN '<50' WHEN {score} < 75 THEN '50-75' WHEN {score} < 90 THEN '75-90'
            ELSE '90+' END)"""


def cells(table: str, columns: Iterable[str], id_columns: str = "row_id") -> str:
    """Unpivot the given columns into (field, value) rows."""
    return (
        "("
        + union_all(
            f"SELECT {id_columns}, '{name}' AS field, {name} AS value FROM {table}"
            for name in columns
        )
        + ")"
    )


def nan_to_null(name: str) -> str:
    """Replace NaN with null. DuckDB may optimize ``isnan`` away because Parquet statistics exclude NaN."""
    return f"(CASE WHEN {name}::VARCHAR NOT LIKE '%nan' THEN {name} END)"


def without_nan(table: str) -> str:
    """Replace NaN with null in all amount columns."""
    amount_exprs = listed(f"{nan_to_null(name)} AS {name}" for name in AMOUNT_FIELDS)
    return f"(SELECT * REPLACE ({amount_exprs}) FROM {table})"


DEALS = without_nan("crm_deals")
COLUMN_LIST = listed(FIELDS)
COMPANY_KEY = normalize_key("company_name")
DUPLICATE_KEY = f"{COMPANY_KEY}, date_sourced"

HAS_REVERSED_DATES = f"coalesce({day('date_reviewed')} < {day('date_sourced')}, false)"
HAS_FUTURE_DATE = (
    "coalesce("
    + " OR ".join(f"{day(name)} > {AUDIT_DATE}" for name in DATE_FIELDS)
    + ", false)"
)
REVENUE_OUTLIER = "coalesce(revenue_usd NOT BETWEEN 1000000 AND 200000000, false)"

# Row-level rules as (dimension, rule name, passed row count, evaluated row count, required columns).
RULES = [
    *(
        ("completeness", name, count(f"NOT {blank(name)}"), "count(*)", [name])
        for name in SCORED_FIELDS
    ),
    *(
        (
            "consistency",
            name,
            count(allowed(name, strip(name))),
            f"count({name})",
            [name],
        )
        for name in CATEGORY_FIELDS
    ),
    (
        "accuracy",
        "email_format",
        count(is_valid_email("contact_email")),
        count("contact_email <> ''"),
        ["contact_email"],
    ),
    (
        "accuracy",
        "date_sequence_sourced_reviewed",
        count(f"NOT {HAS_REVERSED_DATES}"),
        "count(*)",
        DATE_FIELDS,
    ),
    (
        "accuracy",
        "no_future_dates",
        count(f"NOT {HAS_FUTURE_DATE}"),
        "count(*)",
        DATE_FIELDS,
    ),
    (
        "accuracy",
        "ebitda_vs_revenue",
        count("coalesce(abs(ebitda_usd) <= revenue_usd, true)"),
        "count(*)",
        AMOUNT_FIELDS[:2],
    ),
    (
        "accuracy",
        "revenue_range",
        count(f"NOT {REVENUE_OUTLIER}"),
        "count(*)",
        ["revenue_usd"],
    ),
]


def trimmed(table: str) -> str:
    """Trim all text columns and replace blanks with null."""
    text_exprs = listed(f"nullif({strip(name)}, '') AS {name}" for name in TEXT_FIELDS)
    return f"(SELECT * REPLACE ({text_exprs}) FROM {table})"


def tidied(table: str) -> str:
    """Trim text columns and standardize category values."""
    category_exprs = listed(
        f"{standardize(name)} AS {name}" for name in CATEGORY_FIELDS
    )
    return f"(SELECT * REPLACE ({category_exprs}) FROM {trimmed(table)})"


def with_flags(table: str) -> str:
    """Parse the date columns and add ``date_flag`` and ``financial_flag``."""
    return f"""(
        SELECT * REPLACE ({listed(f"{day(name)} AS {name}" for name in DATE_FIELDS)})
        FROM (
            SELECT *,
                CASE WHEN {HAS_REVERSED_DATES} THEN 'INVALID_SEQUENCE' WHEN {HAS_FUTURE_DATE} THEN 'FUTURE_DATE' ELSE '' END AS date_flag,
                concat_ws('|',
                    CASE WHEN {REVENUE_OUTLIER} THEN 'REVENUE_OUTLIER' END,
                    CASE WHEN ebitda_usd < 0 THEN 'NEGATIVE_EBITDA' END) AS financial_flag
            FROM {table}))"""


def deduplicate(table: str, order_by: str = "row_id") -> str:
    """Keep the first row for each duplicate key."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {DUPLICATE_KEY} ORDER BY {order_by}) = 1)"


def cleaned(table: str, order_by: str = "row_id") -> str:
    """Apply all cleaning steps: normalize text, deduplicate, parse dates and add flags."""
    return with_flags(deduplicate(tidied(table), order_by))


def dates_as_text(table: str) -> str:
    """Cast dates to ISO strings so that a cleaned table can be scored like a raw one."""
    return f"(SELECT * REPLACE ({listed(f'{name}::VARCHAR AS {name}' for name in DATE_FIELDS)}) FROM {table})"


def with_scores(table: str) -> str:
    """Add completeness, consistency, accuracy and overall quality scores to each record."""
    populated_count = " + ".join(f"({name} IS NOT NULL)::INT" for name in SCORED_FIELDS)
    allowed_count = " + ".join(
        f"{allowed(name, strip(name))}::INT"
        for name in CATEGORY_FIELDS
        if name != "focus_area"
    )
    email_check = (
        f"coalesce(contact_email = '' OR {is_valid_email('contact_email')}, true)::INT"
    )
    weighted_score = "completeness * 0.4::DOUBLE + consistency * 0.3::DOUBLE + accuracy * 0.3::DOUBLE"
    return f"""(
        SELECT *, {tenths(weighted_score)} AS quality_score
        FROM (
            SELECT *, {percent(populated_count, "14")} AS completeness, {percent(allowed_count, "4")} AS consistency,
                {percent(f"{email_check} + (NOT {HAS_REVERSED_DATES})::INT", "2")} AS accuracy
            FROM {table}))"""


def build_scorecard_from_rates(
    rates: dict[str, list[str]], table: str, by: str = ""
) -> str:
    """Build a scorecard from each dimension's unrounded pass rates, given as aggregates over ``table``."""
    dimension_scores = listed(
        f"round_even(list_avg([{listed(f'round_even({rate} * 10, 0)' for rate in dimension_rates)}]), 0) / 10 AS {dimension}"
        for dimension, dimension_rates in rates.items()
    )
    composite = "completeness * 0.3::DOUBLE + consistency * 0.3::DOUBLE + accuracy * 0.25::DOUBLE + uniqueness * 0.15::DOUBLE"
    group_prefix = f"{by}, " if by else ""
    return f"""
        SELECT {group_prefix}total_records, {tenths(composite)} AS composite_score, {listed(rates)}
        FROM (SELECT {group_prefix}count(*) AS total_records, {dimension_scores} FROM {table} GROUP BY ALL)"""


def scorecard(
    table: str, by: str = "", within: str = "", *, headed: bool = False
) -> str:
    """Build a deal scorecard for each ``by`` group, detecting duplicates per ``within`` partition.

    If ``headed`` is true, skip rules whose required columns are not all in the ``header`` list column.
    """

    def guard_rate(required_columns: list[str], rate: str) -> str:
        return (
            f"(CASE WHEN list_has_all(any_value(header), {required_columns}) THEN {rate} END)"
            if headed
            else rate
        )

    rates: dict[str, list[str]] = {}
    for dimension, _, passed, evaluated, required_columns in RULES:
        rates.setdefault(dimension, []).append(
            guard_rate(required_columns, f"coalesce({percent(passed, evaluated)}, 0)")
        )
    rates["uniqueness"] = [
        guard_rate(
            ["company_name", "date_sourced"], percent(count("copies = 1"), "count(*)")
        )
    ]
    partition_key = f"{within}, {DUPLICATE_KEY}" if within else DUPLICATE_KEY
    return build_scorecard_from_rates(
        rates,
        f"(SELECT *, count(*) OVER (PARTITION BY {partition_key}) AS copies FROM {table})",
        by,
    )


def comparison(before: str, after: str) -> str:
    """Compare two scorecards, returning one row per metric."""
    scores = """
        unnest(['Composite', 'Completeness', 'Consistency', 'Accuracy', 'Uniqueness']) AS metric,
        unnest([composite_score, completeness, consistency, accuracy, uniqueness])"""
    return f"""
        SELECT *, {tenths("score_after - score_before")} AS delta, score_after >= 95 AS meets_target
        FROM (SELECT {scores} AS score_before FROM ({before}))
        JOIN (SELECT {scores} AS score_after FROM ({after})) USING (metric)"""


CLEANED_DEALS = cleaned(DEALS)

# Each export record with its parsed cells (null if the quoting is malformed) and its file's header.
EXPORT_RECORDS = f"""(
    WITH lines AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header FROM export_lines
    ), split AS (
        SELECT *, CASE WHEN regexp_full_match(content, '(?:{_CSV_CELL_PATTERN})(?:,(?:{_CSV_CELL_PATTERN}))*') THEN list_transform(
            regexp_extract_all(content || ',', '({_CSV_CELL_PATTERN}),', 1),
            lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) END AS cells
        FROM (
            SELECT *, CASE WHEN is_header THEN regexp_replace(record_text, '^' || chr(65279), '') ELSE record_text END
                AS content
            FROM lines)
    )
    SELECT split.*, coalesce(top.cells, []) AS header
    FROM split JOIN (SELECT file_id, cells FROM split WHERE is_header) AS top USING (file_id))"""


def _parse_export_field(name: str) -> str:
    cell = f"cells[list_position(header, '{name}')]"
    return (
        number(cell)
        if name in AMOUNT_FIELDS
        else f"CASE WHEN NOT {is_missing_token(cell)} THEN {cell} END"
    )


LOADED_EXPORTS = f"""(
    SELECT file_id, line_no, header, {listed(f"{_parse_export_field(name)} AS {name}" for name in FIELDS)}
    FROM {EXPORT_RECORDS} WHERE NOT is_header AND len(cells) = len(header))"""

ALIAS_SUGGESTIONS = f"""
    WITH tidied AS {tidied("crm_deals")}, unresolved AS (
        SELECT field, {normalize_key("typed.value")} AS spelling, count(*) AS records
        FROM {cells("crm_deals", CATEGORY_FIELDS)} AS typed
        JOIN {cells("tidied", CATEGORY_FIELDS)} AS standard USING (row_id, field)
        ANTI JOIN allowed_values ON field_name = field AND allowed_value = standard.value
        WHERE standard.value IS NOT NULL GROUP BY ALL
    ), known (field, form, meaning) AS (
        SELECT field_name, lower(allowed_value), allowed_value FROM allowed_values
        UNION ALL SELECT field_name, dirty, clean FROM value_aliases
    ), compared AS (
        SELECT *, {edit_distance("spelling", "form")} AS distance FROM unresolved LEFT JOIN known USING (field))
    SELECT field, spelling, records, distance,
        CASE WHEN distance <= 2 AND distance < length(spelling) / 2 THEN meaning END AS suggestion
    FROM compared QUALIFY row_number() OVER (PARTITION BY field, spelling ORDER BY distance, meaning) = 1"""
