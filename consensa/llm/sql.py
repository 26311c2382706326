"""Reference DuckDB SQL for the exact corpus jobs. The tests compare each job's output with its reference query."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NGRAMS_SQL = "[array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]"

NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, v.vec_id,
               coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.steps, v.steps)]), 0)::BIGINT AS score
        FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
        WHERE q.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""

BENCHMARK_OVERLAPS_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
    items AS (
        SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
               least(len(words), 10) AS width
        FROM benchmark),
    windows AS (
        SELECT item_id, width, unnest({_NGRAMS_SQL}) AS phrase
        FROM items
        WHERE width > 0),
    phrases AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest({_NGRAMS_SQL}) AS phrase
        FROM texts, (SELECT DISTINCT width FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
        FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
              FROM phrases JOIN windows USING (phrase))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
           sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""

DEDUPLICATED_LINES_SQL = rf"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(range(len(parts))) AS number, unnest(parts) AS text FROM split),
    keyed AS (
        SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line_key FROM lines),
    judged AS (
        SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS goes FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
           sha256(coalesce(string_agg(text, chr(10) ORDER BY number) FILTER (NOT goes), '')) AS kept_sha256
    FROM judged
    GROUP BY doc_id
"""

NEAR_DUPLICATE_CLUSTERS_SQL = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM texts
        WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other
        FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
    reached AS (
        SELECT doc_id, doc_id AS found FROM sizes
        UNION
        SELECT doc_id, other FROM reached JOIN links ON one = found)
    SELECT doc_id, n_shingles, min(found) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
