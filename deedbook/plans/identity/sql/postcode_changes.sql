WITH @recorded_sales,
steps AS (
    SELECT property_key, sale_date, postcode AS new_postcode,
        lag(postcode) OVER (PARTITION BY property_key ORDER BY sale_date, seq) AS old_postcode
    FROM recorded_sales WHERE sale_date IS NOT NULL AND length(outcode) >= 2
)
SELECT old_postcode, new_postcode, count(*) AS move_count,
    count(DISTINCT property_key) AS property_count,
    min(sale_date) AS first_seen, max(sale_date) AS last_seen
FROM steps WHERE old_postcode <> new_postcode GROUP BY ALL
