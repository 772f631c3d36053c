WITH @live_sales
SELECT *, (sale_date - previous_date)::INT AS days_held, price / previous_price AS price_factor,
    CASE WHEN days_held >= 365 THEN pow(price_factor, 365.25::DOUBLE / days_held) END
        AS annual_factor
FROM (
    SELECT tran_uid, property_id, sale_date, price, lag(tran_uid) OVER w AS previous_tran_uid,
        lag(sale_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
    FROM live_sales WINDOW w AS (PARTITION BY property_id ORDER BY sale_date, doc_id)
)
WHERE previous_date IS NOT NULL
