WITH @line_sales, @keyed_properties
SELECT property_key, count(*) AS sale_count, property_id
FROM monthly_sales LEFT JOIN preferred_properties USING (property_key) GROUP BY ALL
