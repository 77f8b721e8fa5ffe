"""DuckDB SQL equivalents of the profiling queries."""

from rowgauge.queries import data_sql as sql

_LABEL = sql.title("replace(field, '_', ' ')")


def _status(rate: str) -> str:
    return f"CASE WHEN {rate} >= 90 THEN 'Good' WHEN {rate} >= 75 THEN 'Needs Attention' ELSE 'Critical' END AS status"


_POPULATED_COUNTS = sql.union_all(
    f"SELECT '{name}' AS field, count(*) AS total, {sql.count(f'NOT {sql.blank(name)}')} AS populated FROM {sql.DEALS}"
    for name in sql.SCORED_FIELDS
)

FIELD_COMPLETENESS = f"""
    SELECT *, (row_number() OVER (ORDER BY completeness_pct, label))::INT AS rank_no, {_status("completeness_pct")}
    FROM (
        SELECT *, total - populated AS missing, {sql.tenths(sql.percent("populated", "total"))} AS completeness_pct,
            {_LABEL} AS label
        FROM ({_POPULATED_COUNTS}))"""

_VALID_CATEGORY_COUNTS = sql.union_all(
    f"""SELECT '{name}' AS field, {sql.count(sql.allowed(name, sql.strip(name)))} AS valid, count({name}) AS given
        FROM crm_deals"""
    for name in sql.CATEGORY_FIELDS
)

CATEGORY_CONSISTENCY = f"""
    SELECT field, valid, given - valid AS invalid,
        coalesce({sql.tenths(sql.percent("valid", "given"))}, 0) AS consistency_pct,
        {_LABEL} AS label, {_status("consistency_pct")}
    FROM ({_VALID_CATEGORY_COUNTS})"""

ACCURACY_CHECKS = sql.union_all(
    f"""SELECT '{name}' AS check_name, {passed} AS valid, {evaluated} - {passed} AS invalid,
            coalesce({sql.tenths(sql.percent(passed, evaluated))}, 0) AS accuracy_pct
        FROM {sql.DEALS}"""
    for dimension, name, passed, evaluated, _ in sql.RULES
    if dimension == "accuracy"
)

_WITH_DUPLICATE_COUNTS = f"(SELECT *, count(*) OVER (PARTITION BY {sql.DUPLICATE_KEY}) AS copies FROM crm_deals)"

UNIQUENESS_SUMMARY = f"""
    SELECT count(*) AS total_records, {sql.count("copies > 1")} AS duplicate_records,
        {sql.count("copies = 1")} AS unique_records,
        {sql.tenths(sql.percent("unique_records", "total_records"))} AS uniqueness_pct
    FROM {_WITH_DUPLICATE_COUNTS}"""


def _lineitem_pct(condition: str) -> str:
    return sql.percent(sql.count(condition), "count(*)")


_LINEITEM_VALUE_COLUMNS = "orderkey partkey suppkey linenumber quantity extendedprice discount tax shipdate".split()

LINEITEM_SCORECARD = sql.build_scorecard_from_rates(
    {
        "completeness": [
            *(
                _lineitem_pct(f"{sql.nan_to_null(f'l_{name}')} IS NOT NULL")
                for name in _LINEITEM_VALUE_COLUMNS
            ),
            *(
                _lineitem_pct(f"NOT {sql.blank(name)}")
                for name in ["l_returnflag", "l_linestatus"]
            ),
        ],
        "consistency": [
            f"coalesce({sql.percent(sql.count(f'{sql.strip(name)} IN {codes}'), f'count({name})')}, 0)"
            for name, codes in [
                ("l_returnflag", ("A", "N", "R")),
                ("l_linestatus", ("F", "O")),
            ]
        ],
        "accuracy": [
            _lineitem_pct(
                f"coalesce({sql.nan_to_null('l_quantity')} BETWEEN 1 AND 50, true)"
            ),
            _lineitem_pct(
                f"coalesce({sql.nan_to_null('l_extendedprice')} BETWEEN 1000 AND 100000, true)"
            ),
            _lineitem_pct("coalesce(l_shipdate::DATE <= DATE '2001-01-01', true)"),
        ],
        "uniqueness": [_lineitem_pct("copies = 1")],
    },
    "(SELECT *, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies FROM lineitem)",
)

NULL_COUNTS = sql.union_all(
    f"""SELECT '{name}' AS field, count(*) - count({name}) AS missing,
            {sql.tenths(sql.percent("missing", "count(*)"))} AS missing_pct
        FROM {sql.DEALS} HAVING missing > 0""" for name in sql.FIELDS
)

CATEGORY_CARDINALITY = sql.union_all(
    f"""SELECT '{name}' AS field, count(DISTINCT {name}) AS unique_values,
            (SELECT count(*) FROM allowed_values WHERE field_name = '{name}') AS expected_unique
        FROM crm_deals""" for name in sql.CATEGORY_FIELDS
)

INVALID_EXAMPLES = sql.union_all(
    f"""SELECT '{name}' AS field, (row_number() OVER (ORDER BY min(row_id)))::INT AS rank_no, {name} AS value,
            min(row_id) AS first_row_id
        FROM crm_deals WHERE {name} IS NOT NULL AND NOT {sql.allowed(name, sql.strip(name))}
        GROUP BY {name} QUALIFY rank_no <= 5"""
    for name in sql.CATEGORY_FIELDS
)

DUPLICATE_COMPANY_EXAMPLES = f"""
    SELECT (row_number() OVER (ORDER BY min(row_id)))::INT AS rank_no, {sql.COMPANY_KEY} AS company,
        min(row_id) AS first_row_id
    FROM {_WITH_DUPLICATE_COUNTS} WHERE copies > 1 GROUP BY company QUALIFY rank_no <= 10"""

_HAS_UNPARSEABLE_DATE = " OR ".join(
    f"(NOT {sql.blank(name)} AND {sql.day(name)} IS NULL)" for name in sql.DATE_FIELDS
)
_STAGE_DATE_OUT_OF_ORDER = " OR ".join(
    f"{sql.day('stage_date')} < {sql.day(name)}"
    for name in ["date_sourced", "date_reviewed"]
)

TIMELINESS_SUMMARY = f"""
    SELECT count(*) AS total_records, {sql.count("garbled")} AS unreadable, {sql.count("disordered")} AS out_of_order,
        {sql.count("ahead")} AS future, {sql.count("NOT (garbled OR disordered OR ahead)")} AS timely,
        {sql.tenths(sql.percent("timely", "total_records"))} AS timeliness_pct
    FROM (
        SELECT {_HAS_UNPARSEABLE_DATE} AS garbled, coalesce({sql.HAS_REVERSED_DATES} OR {_STAGE_DATE_OUT_OF_ORDER}, false) AS disordered,
            {sql.HAS_FUTURE_DATE} AS ahead
        FROM crm_deals)"""

_MISSING_FIELDS = sql.listed(
    f"CASE WHEN {sql.blank(name)} THEN '{name}' END" for name in sql.SCORED_FIELDS
)

MISSING_FIELD_PATTERNS = f"""
    SELECT coalesce(array_to_string(gaps, ','), '') AS pattern, len(gaps)::INT AS missing_fields,
        len(list_intersect(gaps, {sql.CRITICAL_FIELDS}))::INT AS missing_critical, count(*) AS records,
        {sql.percent("count(*)", "(SELECT count(*) FROM crm_deals)")} AS records_pct
    FROM (SELECT list_sort(list_distinct([{_MISSING_FIELDS}])) AS gaps FROM {sql.DEALS})
    GROUP BY gaps"""

VALUE_FORMAT_PATTERNS = f"""
    SELECT field,
        regexp_replace(regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
            AS shape,
        count(*) AS records, {sql.percent("count(*)", "sum(count(*)) OVER (PARTITION BY field)")} AS records_pct,
        arg_min(value, row_id) AS example
    FROM {sql.cells("crm_deals", ["deal_id", *sql.DATE_FIELDS, "contact_phone", "state"])}
    WHERE value IS NOT NULL GROUP BY field, shape"""

FOCUS_AREA_MISMATCHES = f"""
    SELECT row_id, deal_id, industry, focus_area, parent_industry AS expected_industry
    FROM (SELECT row_id, industry, focus_area FROM {sql.tidied("crm_deals")})
    JOIN (SELECT row_id, deal_id FROM crm_deals) USING (row_id)
    JOIN allowed_values ON field_name = 'focus_area' AND allowed_value = focus_area
    WHERE parent_industry <> industry AND {sql.allowed("industry", "industry")}"""

PEER_GROUP_OUTLIERS = f"""
    WITH tidied AS {sql.tidied(sql.DEALS)},
    amounts AS {sql.cells("tidied", sql.AMOUNT_FIELDS, "row_id, coalesce(focus_area, '') AS focus_area")},
    quartiles AS (
        SELECT field, focus_area, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM amounts GROUP BY ALL HAVING count(value) >= 20)
    SELECT row_id, field, focus_area, value AS amount, q1, q3, CASE WHEN value < q1 THEN 'LOW' ELSE 'HIGH' END AS side
    FROM amounts JOIN quartiles USING (field, focus_area)
    WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)"""
