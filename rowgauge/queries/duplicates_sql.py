"""DuckDB SQL for the duplicate queries. Fuzzy matching is brute force and only suitable for small tables."""

from rowgauge.queries import data_sql as sql

DUPLICATE_ROWS = f"""
    SELECT *, count(*) OVER (PARTITION BY {sql.DUPLICATE_KEY}) AS group_size FROM {sql.DEALS} QUALIFY group_size > 1"""

FLAG_DUPLICATES = f"""
    SELECT row_id, deal_id, min(row_id) OVER (PARTITION BY {sql.DUPLICATE_KEY}) AS first_row_id,
        row_id <> first_row_id AS is_duplicate
    FROM crm_deals"""

DEDUPLICATE_DEALS = f"SELECT * FROM {sql.deduplicate(sql.DEALS)}"

DEAL_ID_COLLISIONS = f"""
    SELECT id AS deal_id, count(*) AS records, count(DISTINCT [{sql.DUPLICATE_KEY}]) AS distinct_deals,
        CASE WHEN distinct_deals = 1 THEN 'REPEATED' ELSE 'REISSUED' END AS kind,
        min(row_id) AS first_row_id, max(row_id) AS last_row_id
    FROM (SELECT *, {sql.strip("deal_id")} AS id FROM crm_deals)
    WHERE id <> '' GROUP BY id HAVING records > 1"""

_NORMALIZED_CTE = f"tidied AS {sql.tidied(sql.DEALS)}"

DUPLICATE_FIELD_LOSSES = f"WITH {_NORMALIZED_CTE} " + sql.union_all(
    f"""SELECT '{name}' AS field, count(*) AS duplicate_groups, {sql.count("variants > 1")} AS groups_conflicting,
            {sql.count("kept IS NULL AND variants > 0")} AS groups_losing
        FROM (
            SELECT count(DISTINCT {name}) AS variants, first({name} ORDER BY row_id) AS kept
            FROM tidied GROUP BY {sql.DUPLICATE_KEY} HAVING count(*) > 1)"""
    for name in sql.FIELDS
)

_FIRST_NON_NULL_VALUES = sql.listed(
    f"any_value({name} ORDER BY row_id) AS best_{name}" for name in sql.FIELDS
)
_FILLED_FIELD_COUNT = " + ".join(
    f"(first({name} ORDER BY row_id) IS NULL AND count({name}) > 0)::INT"
    for name in sql.FIELDS
)

MERGE_DUPLICATE_RECORDS = f"""
    WITH {_NORMALIZED_CTE}, merged (row_id, {sql.COLUMN_LIST}, records, fields_filled) AS (
        SELECT min(row_id), {_FIRST_NON_NULL_VALUES}, count(*), {_FILLED_FIELD_COUNT} FROM tidied GROUP BY {sql.DUPLICATE_KEY})
    SELECT * FROM merged"""

_NEAR_PAIR_CTES = f"""
    named AS (
        SELECT row_id, {sql.COMPANY_KEY} AS company, {sql.day(sql.strip("date_sourced"))} AS sourced_on FROM crm_deals),
    entries AS (
        SELECT company, sourced_on, count(*) AS records, min(row_id) AS node
        FROM named WHERE company <> '' AND sourced_on IS NOT NULL GROUP BY ALL
    ), pairs AS (
        SELECT * FROM (
            SELECT sourced_on, a.company AS company_a, b.company AS company_b,
                {sql.edit_distance("a.company", "b.company")} AS distance,
                a.records AS records_a, b.records AS records_b, a.node AS node_a, b.node AS node_b
            FROM entries AS a JOIN entries AS b USING (sourced_on)
            WHERE a.company < b.company AND abs(length(a.company) - length(b.company)) <= 2)
        WHERE distance <= 2)"""

NEAR_DUPLICATE_PAIRS = (
    f"WITH {_NEAR_PAIR_CTES} SELECT * EXCLUDE (node_a, node_b) FROM pairs"
)

# Connected components: label each node in `entries` with the smallest node reachable via the bidirectional `links`.
_CONNECTED_COMPONENT_CTES = """
    reach (node, reached) AS (
        SELECT node, node FROM entries UNION SELECT node, target FROM reach JOIN links ON origin = reached),
    roots AS (SELECT node, min(reached) AS root FROM reach GROUP BY node)"""

NEAR_DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE {_NEAR_PAIR_CTES},
    links (origin, target) AS (SELECT unnest([node_a, node_b]), unnest([node_b, node_a]) FROM pairs), {_CONNECTED_COMPONENT_CTES}
    SELECT row_id, coalesce(root, row_id) AS cluster_row_id,
        count(*) OVER (PARTITION BY cluster_row_id) AS cluster_records, row_id <> cluster_row_id AS is_duplicate
    FROM named LEFT JOIN entries USING (company, sourced_on) LEFT JOIN roots USING (node)"""

COMPANY_ENTITY_CLUSTERS = f"""
    WITH RECURSIVE named AS (
        SELECT {sql.COMPANY_KEY} AS node, {sql.strip("contact_email")} AS address FROM crm_deals WHERE node <> ''),
    entries AS (SELECT node, count(*) AS records FROM named GROUP BY node),
    genuine AS (
        SELECT * FROM (SELECT DISTINCT node, lower(address) AS email FROM named WHERE {sql.is_valid_email("address")})
        QUALIFY count(*) OVER (PARTITION BY email) <= 20 AND count(*) OVER (PARTITION BY node) <= 20),
    links (origin, target) AS (SELECT a.node, b.node FROM genuine AS a JOIN genuine AS b USING (email)), {_CONNECTED_COMPONENT_CTES}
    SELECT node AS company_key, root AS entity_key, count(*) OVER (PARTITION BY root) AS entity_names,
        (sum(records) OVER (PARTITION BY root))::BIGINT AS entity_records
    FROM entries JOIN roots USING (node)"""

SIMILAR_COMPANY_NAMES = f"""
    WITH sets AS (
        SELECT company,
            list_distinct([substring(company, place, 3) FOR place IN range(1, length(company) - 1)]) AS grams
        FROM (SELECT DISTINCT {sql.COMPANY_KEY} AS company FROM crm_deals)
    ), grams AS (SELECT company, len(grams) AS size, unnest(grams) AS gram FROM sets)
    SELECT a.company AS company_a, b.company AS company_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM grams AS a JOIN grams AS b USING (gram)
    WHERE a.company < b.company AND 3 * greatest(a.size, b.size) <= 4 * least(a.size, b.size)
    GROUP BY a.company, b.company, a.size, b.size HAVING similarity >= 0.75"""

CONFLICTING_PAIR_VERDICTS = f"""
    SELECT least(left_row_id, right_row_id) AS row_id_a, greatest(left_row_id, right_row_id) AS row_id_b,
        {sql.count("is_match")} AS for_match, {sql.count("NOT is_match")} AS against_match,
        last(is_match ORDER BY reviewed_at, pair_id) AS latest_is_match
    FROM reviewed_pairs WHERE is_match IS NOT NULL AND reviewed_at IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT is_match) = 2"""
