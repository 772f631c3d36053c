WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ngrams AS (
    SELECT doc, place, unnest([1, 2, 3]) AS n, unnest([word, two, three]) AS ngram
    FROM (
        SELECT *, lag(word) OVER text || ' ' || word AS two,
               lag(word, 2) OVER text || ' ' || lag(word) OVER text || ' ' || word AS three
        FROM places WINDOW text AS (PARTITION BY doc ORDER BY place)
    )
), counted AS (
    SELECT doc, place, n,
           count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc) AS elsewhere
    FROM ngrams WHERE ngram IS NOT NULL
), longest AS (
    SELECT doc, place, coalesce(max(n) FILTER (elsewhere > 0), 0) AS n,
           coalesce(arg_max(elsewhere, n) FILTER (elsewhere > 0), 1) AS elsewhere,
           count(*) OVER () - count(*) OVER (PARTITION BY doc) AS other_words
    FROM counted GROUP BY doc, place
), scores AS (
    SELECT word.doc, word.n,
           log10(word.elsewhere / coalesce(context.elsewhere, greatest(other_words, 1)))
               + (least(word.place, 3) - word.n) * log10(0.4) AS score
    FROM longest AS word
    LEFT JOIN counted AS context
        ON context.doc = word.doc AND context.place = word.place - 1 AND context.n = word.n - 1
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log10_score,
       [count(*) FILTER (n = 0), count(*) FILTER (n = 1), count(*) FILTER (n = 2),
        count(*) FILTER (n = 3)] AS matched,
       pow(10, -avg(score)) AS perplexity
FROM texts LEFT JOIN scores USING (doc)
GROUP BY doc, doc_id
