WITH @line_sales,
fates AS (
    SELECT coalesce(file_month::VARCHAR, 'history') AS file_label, price,
        CASE WHEN reason IN ('blank', 'malformed') THEN 'malformed'
             WHEN district <> 'BIRMINGHAM' THEN 'other_region'
             WHEN price IS NULL THEN 'bad_price'
             WHEN length(outcode) < 2 THEN 'short_outcode'
             ELSE 'loadable' END AS fate
    FROM cleaned_lines
)
SELECT file_label, count(*) AS line_count,
    count(*) FILTER (fate = 'malformed') AS malformed,
    count(*) FILTER (fate = 'other_region') AS other_region,
    count(*) FILTER (fate = 'bad_price') AS bad_price,
    count(*) FILTER (fate = 'short_outcode') AS short_outcode,
    count(*) FILTER (fate = 'loadable') AS loadable,
    coalesce(sum(price) FILTER (fate = 'loadable'), 0)::BIGINT AS loadable_price,
    malformed = 0 AND bad_price = 0 AS passes_strict
FROM fates GROUP BY file_label
