"""DuckDB SQL equivalents of the streaming jobs' final output tables, computed in a single batch."""

from rowgauge.queries import data_sql as sql

_UPDATES = sql.without_nan("(SELECT DISTINCT * FROM deal_updates)")
_EDITS = f"(SELECT * FROM {_UPDATES} WHERE NOT is_deleted)"

STREAM_CLEAN_AND_SCORE = f"""
    WITH cleaned AS {sql.with_flags(sql.tidied(_EDITS))}
    SELECT update_id, {sql.COLUMN_LIST}, date_flag, financial_flag, quality_score
    FROM cleaned
    JOIN (SELECT update_id, quality_score FROM {sql.with_scores(sql.dates_as_text("cleaned"))}) USING (update_id)"""

STREAM_FIRST_OCCURRENCES = f"""
    SELECT row_id, deal_id, company_name, date_sourced, count(*) OVER (PARTITION BY {sql.DUPLICATE_KEY}) - 1 AS copies_dropped
    FROM crm_deals QUALIFY row_id = min(row_id) OVER (PARTITION BY {sql.DUPLICATE_KEY})"""

STREAM_CURRENT_OWNER_QUALITY = f"""
    SELECT coalesce({sql.strip("deal_owner")}, '') AS owner, count(*) AS deals,
        {sql.count("quality_score < 75")} AS low_deals, avg(quality_score) AS mean_score
    FROM (
        SELECT *, {sql.strip("deal_id")} AS id FROM {sql.with_scores(_UPDATES)} WHERE id <> ''
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1)
    WHERE NOT is_deleted GROUP BY owner"""

_INCOMPLETE = " OR ".join(map(sql.blank, sql.CRITICAL_FIELDS))
_NONSTANDARD = " OR ".join(
    f"({name} NOTNULL AND NOT {sql.allowed(name, sql.strip(name))})"
    for name in sql.CATEGORY_FIELDS
)

STREAM_DAILY_QUALITY = f"""
    SELECT changed_at::DATE AS changed_on, count(*) AS updates,
        {sql.count("synced_at > changed_at + INTERVAL 24 HOUR")} AS late_updates,
        {sql.count(_INCOMPLETE)} AS incomplete, {sql.count(_NONSTANDARD)} AS nonstandard,
        avg(quality_score) AS mean_score
    FROM {sql.with_scores(_EDITS)} GROUP BY changed_on"""

STREAM_RUNNING_SCORECARD = f"""
    WITH loaded AS {sql.LOADED_EXPORTS}, so_far AS (
        SELECT files.file_id, loaded.* EXCLUDE (file_id, header)
        FROM (SELECT DISTINCT file_id FROM loaded) AS files JOIN loaded ON loaded.file_id <= files.file_id)
    {sql.scorecard("so_far", by="file_id", within="file_id")}"""

STREAM_SCORE_DROPS = f"""
    SELECT update_id, id AS deal_id, lag(update_id) OVER history AS previous_update_id,
        lag(quality_score) OVER history AS score_before, quality_score AS score_after
    FROM (SELECT *, {sql.strip("deal_id")} AS id FROM {sql.with_scores(_EDITS)} WHERE id <> '')
    WINDOW history AS (PARTITION BY id ORDER BY changed_at, update_id)
    QUALIFY score_after < score_before AND {sql.band("score_after")} <> {sql.band("score_before")}"""
