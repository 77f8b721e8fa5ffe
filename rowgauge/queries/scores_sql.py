"""DuckDB SQL equivalents of the record score queries."""

from rowgauge.queries import data_sql as sql
from rowgauge.queries import jobs_sql

_RAW_SCORES = sql.with_scores(sql.DEALS)
_CLEANED_SCORES = sql.with_scores(sql.dates_as_text(sql.CLEANED_DEALS))
_SCORES_BY_PHASE = f"""(
    SELECT 'raw' AS phase, quality_score FROM {_RAW_SCORES} UNION ALL SELECT 'cleaned', quality_score FROM {_CLEANED_SCORES})"""
_MEDIAN = "(quantile_disc(quality_score, 0.5) - quantile_disc(-quality_score, 0.5)) / 2"

RECORD_SCORES = f"SELECT row_id, deal_id, completeness, consistency, accuracy, quality_score FROM {_RAW_SCORES}"

SCORE_SUMMARY = f"""
    SELECT phase, count(*) AS records, {sql.tenths("favg(quality_score)")} AS mean_score,
        {sql.tenths(_MEDIAN)} AS median_score, min(quality_score) AS min_score, max(quality_score) AS max_score,
        {sql.count("quality_score < 50")} AS below_50,
        {sql.count("quality_score >= 50 AND quality_score < 75")} AS from_50_to_75,
        {sql.count("quality_score >= 75 AND quality_score < 90")} AS from_75_to_90,
        {sql.count("quality_score >= 90")} AS from_90
    FROM {_SCORES_BY_PHASE} GROUP BY phase"""

SCORE_HISTOGRAM = f"""
    WITH phases AS {_SCORES_BY_PHASE}, ranges AS (
        SELECT phase, CASE WHEN min(quality_score) = max(quality_score) THEN 0.5 ELSE 0 END AS margin,
            min(quality_score) - margin AS lowest, max(quality_score) + margin AS highest
        FROM phases GROUP BY phase
    ), bins AS (
        SELECT phase, bin_no, bin_no * ((highest - lowest) / 20) + lowest AS lo,
            lead(lo, 1, highest) OVER (PARTITION BY phase ORDER BY bin_no) AS hi
        FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM ranges))
    SELECT bins.*, count(quality_score) AS records
    FROM bins
    LEFT JOIN phases ON phases.phase = bins.phase AND quality_score >= lo AND (quality_score < hi OR bin_no = 19)
    GROUP BY ALL"""

SCORE_BAND_MOVES = f"""
    SELECT {sql.band("old.quality_score")} AS band_before,
        CASE WHEN new.quality_score IS NULL THEN 'removed' ELSE {sql.band("new.quality_score")} END AS band_after,
        count(*) AS records,
        {sql.count("new.quality_score > old.quality_score")} AS improved,
        {sql.count("new.quality_score < old.quality_score")} AS worsened
    FROM {_RAW_SCORES} AS old LEFT JOIN {_CLEANED_SCORES} AS new USING (row_id) GROUP BY ALL"""


def _pass_rates(table: str) -> str:
    rules = [*sql.RULES, ("uniqueness", "", sql.count("copies = 1"), "count(*)", [])]
    rates = sql.listed(
        f"{{dimension: '{dimension}', rule: '{rule}', pct: coalesce({sql.tenths(sql.percent(passed, evaluated))}, 0)}}"
        for dimension, rule, passed, evaluated, _ in rules
    )
    with_duplicate_counts = f"(SELECT *, count(*) OVER (PARTITION BY {sql.DUPLICATE_KEY}) AS copies FROM {table})"
    return f"(SELECT unnest([{rates}], recursive := true) FROM {with_duplicate_counts})"


RULE_PASS_RATES_BEFORE_AFTER = f"""
    SELECT dimension, rule, old.pct AS pct_before, new.pct AS pct_after, {sql.tenths("new.pct - old.pct")} AS delta
    FROM {_pass_rates(sql.DEALS)} AS old
    JOIN {_pass_rates(sql.dates_as_text(sql.CLEANED_DEALS))} AS new USING (dimension, rule)"""

REVIEW_FIX_IMPACT = sql.comparison(
    jobs_sql.PROFILE_RAW_DEALS, sql.scorecard(f"({jobs_sql.APPLY_REVIEW_FIXES})")
)

_DEALS_WITH_OWNER = (
    f"(SELECT *, coalesce({sql.strip('deal_owner')}, '') AS owner FROM {sql.DEALS})"
)

SCORECARD_BY_OWNER = f"""
    SELECT *, (rank() OVER (ORDER BY composite_score DESC))::INT AS rank_no, composite_score >= 95 AS meets_target
    FROM ({sql.scorecard(_DEALS_WITH_OWNER, by="owner")})"""

MONTHLY_QUALITY_TREND = f"""
    WITH dated AS (SELECT date_trunc('month', {sql.day("date_sourced")}) AS start, quality_score FROM {_RAW_SCORES})
    SELECT coalesce(strftime(start, '%Y-%m'), 'unknown') AS month, records, low_records, mean_score,
        (SELECT avg(quality_score) FROM dated WHERE date_diff('month', dated.start, months.start) = 1) AS previous_mean,
        (SELECT avg(quality_score) FROM dated WHERE date_diff('month', dated.start, months.start) BETWEEN 0 AND 2)
            AS trailing_mean
    FROM (
        SELECT start, count(*) AS records, {sql.count("quality_score < 75")} AS low_records,
            avg(quality_score) AS mean_score
        FROM dated GROUP BY start) AS months"""

QUALITY_ROLLUP = f"""
    SELECT ['both', 'industry', 'source', 'total'][grouping(sector, channel) + 1] AS grain,
        coalesce(sector, '') AS industry, coalesce(channel, '') AS source, count(*) AS records,
        count(DISTINCT nullif(company, '')) AS companies, avg(quality_score) AS mean_score, {_MEDIAN} AS median_score
    FROM (
        SELECT coalesce({sql.standardize("industry")}, '') AS sector,
            coalesce({sql.standardize("source")}, '') AS channel,
            {sql.COMPANY_KEY} AS company, quality_score
        FROM {_RAW_SCORES})
    GROUP BY CUBE (sector, channel)"""

WORST_RECORDS_PER_OWNER = f"""
    SELECT coalesce(deal_owner, '') AS owner,
        (row_number() OVER (PARTITION BY deal_owner ORDER BY quality_score, row_id))::INT AS rank_no,
        row_id, deal_id, company_name, quality_score
    FROM {_CLEANED_SCORES} QUALIFY rank_no <= 10"""

STAGE_TOTALS_BEFORE_AFTER = f"""
    SELECT stage, {sql.count("is_raw")} AS deals_before, {sql.count("NOT is_raw")} AS deals_after,
        coalesce(sum(deal_size_usd) FILTER (WHERE is_raw), 0) AS size_before,
        coalesce(sum(deal_size_usd) FILTER (WHERE NOT is_raw), 0) AS size_after
    FROM (
        SELECT *, CASE WHEN {sql.allowed("deal_stage", "deal_stage")} THEN deal_stage ELSE '(other)' END AS stage
        FROM (
            SELECT true AS is_raw, deal_stage, deal_size_usd FROM {sql.DEALS}
            UNION ALL SELECT false, deal_stage, deal_size_usd FROM {sql.CLEANED_DEALS}))
    GROUP BY stage"""
