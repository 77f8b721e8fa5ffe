"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH numbered AS (SELECT row_number() OVER () AS row_no, *, string_split(text, chr(10)) AS parts FROM documents),
split AS (SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM numbered),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM split),
boilerplate AS (
    SELECT content FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= 5
),
kept AS (
    SELECT row_no, string_agg(line, chr(10) ORDER BY line_no) AS rest, count(*) AS n_kept
    FROM lines ANTI JOIN boilerplate USING (content) GROUP BY row_no
)
SELECT doc_id,
       CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       CASE WHEN text <> '' THEN len(parts) ELSE 0 END AS n_lines,
       CASE WHEN text <> '' THEN len(parts) - coalesce(n_kept, 0) ELSE 0 END AS n_removed
FROM numbered LEFT JOIN kept USING (row_no)
"""


def build_hard_negatives_sql(table: str) -> str:
    """Build a query that mines hard negatives for every hundredth vector in ``table`` by brute-force scoring."""
    return f"""
    WITH vectors AS (
        SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM {table}
        WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
            list_dot_product(anchor.vector, other.vector)::BIGINT AS score
        FROM vectors AS anchor JOIN vectors AS other ON anchor.vec_id % 100 = 0 AND anchor.vec_id <> other.vec_id
    ), positives AS (
        SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE same_label
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
    )
    SELECT anchor_id, positive_id,
        (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id AS negative_id, positive_score, score AS negative_score
    FROM positives JOIN scored USING (anchor_id)
    WHERE NOT same_label AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
    QUALIFY rank <= 10"""


HARD_NEGATIVES = build_hard_negatives_sql("embeddings")
