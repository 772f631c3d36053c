WITH @live_sales
SELECT district, sale_year,
    (row_number() OVER (PARTITION BY district, sale_year ORDER BY price DESC, tran_uid))::INT
        AS price_rank,
    tran_uid, property_id, sale_date, price, postcode, paon, saon, street
FROM live_sales QUALIFY price_rank <= 10
