"""DuckDB reference queries giving exact results for the corpus queries expressible in SQL."""

_MIN_REACHABLE_ID_CTE = """
reach(id, smallest) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT links.b, reach.smallest FROM reach JOIN links ON links.a = reach.id
    WHERE reach.smallest < links.b
),
components AS (SELECT id, min(smallest) AS component_id FROM reach GROUP BY id)
"""

COSINE_COMPONENTS_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT one.id AS a, other.id AS b FROM usable one JOIN usable other ON one.id <> other.id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
),
{_MIN_REACHABLE_ID_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE
texts AS (
    SELECT doc_id AS id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
nodes AS (
    SELECT id,
           list_distinct([array_to_string(words[n:n + 4], ' ')
                          FOR n IN generate_series(1, greatest(len(words) - 4, 1))
                          IF len(words) > 0]) AS shingles
    FROM texts
),
held AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT one.id AS a, other.id AS b FROM held one JOIN held other USING (shingle)
    GROUP BY one.id, other.id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
{_MIN_REACHABLE_ID_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id,
       (SELECT count(*) FROM links WHERE a = id AND b <> id) AS n_links
FROM nodes JOIN components USING (id)
"""

LINE_DEDUP_SQL = r"""
WITH
texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
