"""Brute-force DuckDB reference queries for the exact corpus jobs, intended for small tables."""

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

# Label each node with its minimum reachable id. Requires `nodes(id)` and a symmetric edge list
# `links(one, other)`.
_CONNECTED_COMPONENTS_CTE = """reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT links.other, reached.other FROM reached JOIN links ON links.one = reached.id
    WHERE reached.other < links.other
), components AS (
    SELECT id, min(other) AS component_id FROM reached GROUP BY id
)"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN_SQL}) AS words
    FROM documents
), placed AS (
    SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), nodes AS (
    SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id
), meetings AS (
    SELECT a.id AS one, b.id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.id != b.id GROUP BY ALL
), links AS (
    SELECT one, other FROM meetings JOIN nodes a ON a.id = one JOIN nodes b ON b.id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), {_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x != 0]) > 0
), links AS (
    SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b ON a.id != b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), {_CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links,
    component_id, id = component_id AS kept
FROM components
"""

RULE_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, {_WORD_PATTERN_SQL}) AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(regexp_extract_all(content, '\p{{Lu}}')) AS n_capitals, len(lines) AS n_lines
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT * EXCLUDE (n_capitals, n_lines),
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * n_symbols <= 10 * word_chars AND 100 * n_capitals <= 50 * word_chars
        AND 100 * n_dup_lines <= 80 * n_lines
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM measured
"""
