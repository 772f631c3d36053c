WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, unnest(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc, count(*) AS size FROM shingles GROUP BY doc
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc AS one, b.doc AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc <> b.doc
        GROUP BY ALL
    ) JOIN sizes AS a ON a.doc = one JOIN sizes AS b ON b.doc = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reached (doc, doc_id) AS (
    SELECT doc, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links ON doc = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.doc = texts.doc) AS component_id,
       (SELECT count(*) FROM links WHERE one = texts.doc) AS n_links
FROM texts LEFT JOIN sizes USING (doc)
