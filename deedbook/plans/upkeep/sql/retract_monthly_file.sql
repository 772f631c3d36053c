WITH @line_sales, @keyed_properties,
loaded AS (
    SELECT l.*, s.postcode, s.outcode, l.file_month = DATE '2023-04-01' AS goes
    FROM (@stream_monthly_update) l JOIN monthly_sales s USING (seq)
),
marks AS (
    SELECT outcode, max(last_number) AS last_number FROM (
        FROM high_marks UNION ALL
        SELECT outcode, id_number FROM (SELECT *, @id_columns FROM loaded)
        WHERE created_month IS NOT NULL
    ) GROUP BY ALL
)
SELECT property_key, l.property_id,
    CASE WHEN created_month IS DISTINCT FROM DATE '2023-04-01' THEN 'kept'
         WHEN bool_and(goes) THEN 'removed' ELSE 'inherited' END AS outcome,
    count(*) FILTER (goes) AS removed_sales,
    count(*) FILTER (NOT goes) AS remaining_sales,
    coalesce(sum(price) FILTER (NOT goes), 0)::BIGINT AS remaining_price,
    coalesce(p.postcode, first(l.postcode ORDER BY file_month, seq DESC) FILTER (NOT goes))
        AS postcode,
    greatest(last_number, 0) AS high_mark
FROM loaded l
LEFT JOIN preferred_properties p USING (property_key) LEFT JOIN marks ON marks.outcode = l.outcode
GROUP BY property_key, l.property_id, created_month, p.postcode, last_number
HAVING bool_or(goes)
