WITH @live_sales
SELECT s.tran_uid, s.outcode, s.ptype, s.sale_date, s.price, count(c.price) AS comparable_count,
    avg(c.price) AS estimated_price, s.price / estimated_price AS price_to_estimate
FROM live_sales s LEFT JOIN live_sales c
    ON c.outcode = s.outcode AND c.ptype = s.ptype AND c.property_id <> s.property_id
    AND c.sale_date BETWEEN s.sale_date - 365 AND s.sale_date - 1
WHERE length(s.outcode) >= 2
GROUP BY s.tran_uid, s.outcode, s.ptype, s.sale_date, s.price
