WITH @line_sales
SELECT property_key, tran_uid, sale_date, price, postcode, record_stat,
    min(sale_date) OVER w AS first_sale_date, count(*) OVER w AS line_count
FROM monthly_sales WHERE sale_date IS NOT NULL
WINDOW w AS (PARTITION BY property_key)
QUALIFY row_number() OVER (PARTITION BY property_key ORDER BY sale_date DESC, seq DESC) = 1
