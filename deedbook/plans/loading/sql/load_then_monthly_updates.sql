WITH @line_sales,
sales AS (
    SELECT *, dense_rank() OVER (ORDER BY file_month NULLS FIRST) AS batch
    FROM cleaned_lines WHERE reason IS NULL AND length(outcode) >= 2
),
properties AS (
    SELECT property_key, outcode, min([batch, seq]) AS arrival,
        arg_max(struct_pack(@address_fields), [-batch, seq]) AS address,
        first(file_month ORDER BY batch) AS first_file_month,
        count(*) AS sale_count, sum(price)::BIGINT AS total_price
    FROM sales GROUP BY ALL
)
SELECT printf('%s-%04d', outcode, row_number() OVER (PARTITION BY outcode ORDER BY arrival))
        AS property_id,
    address.*, first_file_month, sale_count, total_price
FROM properties
