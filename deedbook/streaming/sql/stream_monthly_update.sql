WITH @line_sales, @keyed_properties,
new_keys AS (
    SELECT property_key, outcode, min(struct_pack(file_month, seq)) AS arrival
    FROM monthly_sales ANTI JOIN preferred_properties USING (property_key)
    WHERE length(outcode) >= 2 GROUP BY ALL
),
ids AS (
    SELECT property_key, printf('%s-%04d', outcode, greatest(last_number, 0)
            + row_number() OVER (PARTITION BY outcode ORDER BY arrival)) AS property_id,
        arrival.file_month AS created_month
    FROM new_keys LEFT JOIN high_marks USING (outcode)
    UNION ALL
    SELECT property_key, property_id, NULL FROM preferred_properties
)
SELECT seq, file_month, property_key, property_id, @transaction_fields, created_month
FROM monthly_sales JOIN ids USING (property_key)
