WITH @recorded_sales
SELECT property_key, page, list(struct_pack(@transaction_fields) ORDER BY seq) AS sales
FROM (
    SELECT *, (row_number() OVER (PARTITION BY property_key ORDER BY seq) + 999) // 1000 AS page
    FROM recorded_sales
)
GROUP BY ALL
