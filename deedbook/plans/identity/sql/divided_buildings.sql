WITH @recorded_sales,
parts AS (
    SELECT paon, street, locality, outcode, saon = '' AS is_whole, count(DISTINCT saon) AS names,
        count(*) AS sales, min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM recorded_sales
    WHERE length(outcode) >= 2 AND paon <> '' AND street <> '' AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT paon, street, locality, outcode, f.names AS flat_count,
    w.sales AS whole_sales, w.first_date AS first_whole_date, w.last_date AS last_whole_date,
    f.sales AS flat_sales, f.first_date AS first_flat_date, f.last_date AS last_flat_date,
    CASE WHEN w.last_date < f.first_date THEN 'divided'
         WHEN f.last_date < w.first_date THEN 'joined' ELSE 'mixed' END AS pattern
FROM parts w JOIN parts f USING (paon, street, locality, outcode)
WHERE w.is_whole AND NOT f.is_whole
