WITH @line_sales, @keyed_properties, @live_sales
SELECT s.seq, s.tran_uid, s.sale_date, s.price, p.property_id, e.sale_date AS previous_date,
    e.price AS previous_price, s.price / e.price AS price_factor
FROM monthly_sales s
LEFT JOIN preferred_properties p USING (property_key)
LEFT JOIN live_sales e ON e.property_id = p.property_id AND e.sale_date < s.sale_date
WHERE s.sale_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY e.sale_date DESC, e.doc_id DESC) = 1
